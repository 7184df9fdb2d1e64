"""Packing documents into training sequences of a fixed number of tokens with minimum slack.

A document of a full sequence or more gives its leading full sequences at once; what remains of it waits in a pool.
Each further sequence takes from the pool the multiset of lengths whose sum is closest to the capacity, found by
dynamic programming over a bitset of reachable sums and traced back to the count of each length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from railbird.llm.subwords import WordEncoder
from railbird.llm.tables import document_chunks, texts

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ID_BYTES = 4


def closest_fill(available: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``capacity`` as it can be, not above.

    Bit ``s`` of ``reach`` says that some choice sums to ``s``.  Counts enter in powers of two, so that a length
    that occurs often costs few steps.  The search ends early once the capacity itself is reached.
    """
    within = (1 << (capacity + 1)) - 1
    reach, steps = 1, []
    for length in sorted(available, reverse=True):
        left, take = min(available[length], capacity // length), 1
        while left > 0 and not reach >> capacity:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & within
            left -= take
            take *= 2
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Packer:
    """Packs the pieces of one task.  The pool never holds more than ``pool_sequences`` sequences of tokens."""

    def __init__(self, capacity: int, first_sequence: int, pool_sequences: int = 64):
        self.capacity, self.sequence, self.pool_sequences = capacity, first_sequence, pool_sequences
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.pooled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens, start = len(ids) // ID_BYTES, 0
        while tokens - start >= self.capacity:
            self._place([(doc_id, start, ids[start * ID_BYTES : (start + self.capacity) * ID_BYTES], tokens)])
            start += self.capacity
        if start < tokens:
            self._wait((doc_id, start, ids[start * ID_BYTES :], tokens))
        if self.pooled > self.pool_sequences * self.capacity:
            while self.pooled > self.pool_sequences * self.capacity // 2:
                self._fill(self.capacity)

    def finish(self) -> None:
        """Empties the pool: full sequences first, then ones of the powers of two that make up the rest."""
        while self.pooled:
            self._fill(self.capacity if self.pooled >= self.capacity else 1 << self.pooled.bit_length() - 1)

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.pool[length].append(piece)
        self.pooled += length

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.pooled -= length
        return piece

    def _fill(self, size: int) -> None:
        """One sequence of exactly ``size`` tokens; a gap that no whole piece fits is closed with a cut one."""
        chosen = closest_fill({length: len(pieces) for length, pieces in self.pool.items()}, size)
        pieces = [self._take(length) for length, count in chosen.items() for _ in range(count)]
        gap = size - sum(length * count for length, count in chosen.items())
        if gap:  # every piece left is longer than the gap, or it would have been chosen
            doc_id, start, ids, tokens = self._take(max(self.pool))
            pieces.append((doc_id, start, ids[: gap * ID_BYTES], tokens))
            self._wait((doc_id, start + gap, ids[gap * ID_BYTES :], tokens))
        self._place(pieces)

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, length, ids, tokens, self.sequence, offset))
            offset += length
        self.sequence += 1


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenize every document, append ``end_id`` and pack all tokens into sequences of ``capacity`` tokens.

    ``vocabulary`` is the content of a tokenizer file.  One row per piece: where it starts in its document, its
    length and ids (little-endian unsigned 32-bit), the document's tokens, and the sequence and offset it went to.
    Sequences have no padding: the last few of each task hold a power of two of tokens instead of ``capacity``.
    Every task packs what it reads, so nothing is shuffled, and a repeated task gives the same sequences again.

    A null or empty text is a document of the end token alone; a null ``doc_id`` stays null; repeated rows are
    packed each; an empty table gives no rows.  Other columns of ``docs`` are not read.
    """
    fields = pa.schema(
        [(name, pa.binary() if name == "ids" else pa.int64()) for name in (f.split()[0] for f in SCHEMA.split(", "))]
    )
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * len(fields)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

        for ids, parts in document_chunks(batches, 4 << 20):
            for doc_id, data in zip(ids, parts, strict=True):
                packer.add(doc_id, encoder.encode(data.decode("utf-8", "replace")) + end)
            yield rows()
        packer.finish()
        yield rows()

    return texts(docs).mapInArrow(pack, SCHEMA)
