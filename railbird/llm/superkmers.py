"""Runs of neighbouring windows that share a minimiser, packed by bucket.

To find windows of text that occur more than once, equal windows must meet.  Each window is sent to the bucket of
its minimiser, the fragment in it with the smallest hash (the leftmost of several), which equal windows have in
common.  Neighbouring windows mostly share their minimiser, so a run of them travels as one string, about three
bytes for each byte of text instead of one whole window for each.

Units are bytes or words; a window is ``window`` units and a fragment ``fragment`` units of one document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.tables import document_chunks

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)


class RangeHashes:
    """Hashes of any byte ranges of ``data``: equal ranges have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        powers = np.full(size, BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        powers[1:] = BASE_INVERSE
        self.scale = np.cumprod(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.scale[starts]
        value = (value ^ (value >> np.uint64(32))) * MIX
        return value ^ (value >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, in about log2(width) passes."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class Runs:
    """One entry per run: first window, number of windows, fragment that all of them share, and its hash."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def minimiser_runs(fragments: np.ndarray, bounds: np.ndarray, window: int, fragment: int) -> Runs:
    """Runs over units whose fragment hashes are ``fragments``; documents begin at ``bounds`` (with the end)."""
    width = window - fragment + 1
    none = np.empty(0, np.int64)
    if len(fragments) < width:
        return Runs(none, none, none, none.astype(np.uint64))
    low = np.uint64(0xFFFFFFFF)
    # These arrays are many times the size of the text, so each is reused or let go as soon as it can be.
    ranked = fragments & ~low
    ranked |= np.arange(len(fragments), dtype=np.uint64)
    anchors = sliding_minimum(ranked, width)
    del ranked
    anchors = (anchors & low).view(np.int64)
    inside = np.zeros(len(anchors) + 1, np.int8)  # +1 where a document's windows begin, -1 after its last
    last = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    np.add.at(inside, np.minimum(bounds[:-1], len(anchors)), 1)
    np.add.at(inside, np.minimum(last, len(anchors)), -1)
    valid = np.cumsum(inside[:-1], dtype=np.int8) > 0
    change = np.empty(len(anchors), bool)
    change[:1] = True
    change[1:] = (anchors[1:] != anchors[:-1]) | ~valid[:-1]
    first = np.flatnonzero(change & valid)
    stops = np.flatnonzero(np.append(change[1:] | ~valid[1:], True) & valid)
    return Runs(first, stops - first + 1, anchors[first], fragments[anchors[first]])


def packed(*columns: np.ndarray | bytes) -> bytes:
    """Integer columns, stored as differences of neighbours, and strings as one compressed value."""
    parts = []
    for column in columns:
        if isinstance(column, bytes):
            parts.append(b"s" + column)
        else:
            parts.append(b"i" + np.diff(column, prepend=column.dtype.type(0)).astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes())
    sizes = np.array([len(parts), *map(len, parts)], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(sizes + b"".join(parts))


def unpacked(value: bytes) -> list[np.ndarray | bytes]:
    data = zstandard.ZstdDecompressor().decompress(value)
    count = int(np.frombuffer(data, "<i8", 1)[0])
    sizes = np.frombuffer(data, "<i8", count, 8)
    at, columns = 8 * (count + 1), []
    for size in sizes.tolist():
        part = data[at + 1 : at + size]
        if data[at : at + 1] == b"i":
            part = np.cumsum(np.frombuffer(part, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())
        columns.append(part)
        at += size
    return columns


@dataclass
class Pieces:
    """Packed runs of one bucket: whose they are, where their first window starts, and the text they span."""

    doc: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    at: np.ndarray
    text: bytes

    def strings(self, which: np.ndarray) -> list[bytes]:
        text = self.text
        return [text[a:b] for a, b in zip(self.at[which].tolist(), self.at[which + 1].tolist(), strict=True)]


def unpacked_runs(values: list[bytes]) -> tuple[Pieces, np.ndarray]:
    """The runs of a bucket and the spans already settled, from the values that chunks sent, which are used up.

    Nothing but the result is held afterwards: a bucket's text is not kept a second time beside it.
    """
    columns: list[list] = [[] for _ in range(9)]
    values.reverse()
    while values:
        for column, part in zip(columns, unpacked(values.pop()), strict=True):
            column.append(part)
    text = b"".join(columns[5])
    columns[5].clear()
    doc, start, windows, anchor, size = (np.concatenate(c) for c in columns[:5])
    pieces = Pieces(doc, start, windows, anchor, np.concatenate([[0], np.cumsum(size)]).astype(np.int64), text)
    return pieces, np.stack([np.concatenate(c) for c in columns[6:]], 1)


class BucketWriter:
    """Gathers one chunk's runs by bucket.  Runs with equal text are sent once, for the earliest of their owners.

    So a passage that a third of all documents share crosses the network once per chunk, not once per document.
    ``decide(owner, other, windows)`` gives the spans that are settled when two runs of a chunk are equal.
    """

    def __init__(self, buckets: int, decide: Callable[[tuple, tuple, int], list[tuple[int, int, int]]]):
        self.buckets, self.decide = buckets, decide
        self.runs: dict[bytes, tuple] = {}
        self.settled: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def add(self, doc: int, start: int, windows: int, anchor: int, key: int, text: bytes) -> None:
        own = (doc, start, windows, anchor, key)
        seen = self.runs.get(text)
        if seen is None:
            self.runs[text] = own
            return
        if own < seen:
            self.runs[text] = own
            own, seen = seen, own
        self.settled[key % self.buckets].extend(self.decide(seen, own, windows))

    def rows(self) -> pa.RecordBatch:
        by_bucket: dict[int, list[tuple]] = defaultdict(list)
        for text, (doc, start, windows, anchor, key) in self.runs.items():
            by_bucket[key % self.buckets].append((doc, start, windows, anchor, text))
        numbers, values = [], []
        for bucket in sorted({*by_bucket, *self.settled}):
            doc, start, windows, anchor, text = zip(*by_bucket[bucket], strict=True) if by_bucket[bucket] else [()] * 5
            settled = np.array(self.settled.get(bucket, []), np.int64).reshape(-1, 3)
            columns = [np.array(c, np.int64) for c in (doc, start, windows, anchor, [len(t) for t in text])]
            numbers.append(bucket)
            values.append(packed(*columns, b"".join(text), *settled.T))
        self.runs, self.settled = {}, defaultdict(list)
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(values, pa.binary())], ["bucket", "runs"])


def bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """So many buckets that each gets about ``bucket_bytes`` of the texts, whatever their total."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, ceil(total / bucket_bytes))


def repeated_spans(
    docs: DataFrame,
    cut: Callable[[list[int], list[bytes], BucketWriter], None],
    decide: Callable[[tuple, tuple, int], list[tuple[int, int, int]]],
    resolve: Callable[[Pieces], Iterator[np.ndarray]],
    bucket_bytes: int,
    chunk_bytes: int,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Spans ``(doc_id, begin, end)`` of repeated windows; they may overlap.

    ``cut`` writes the runs of a few documents, ``resolve`` gives the spans of one bucket as rows of three integers.
    The texts are read once more beforehand to size the buckets; a task holds one bucket at a time.
    """
    known = docs.where("doc_id is not null")
    buckets = bucket_count(known, bucket_bytes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, held = BucketWriter(buckets, decide), 0
        for ids, parts in document_chunks(batches, block_bytes):
            cut(ids, parts, writer)
            held += sum(map(len, parts))
            if held >= chunk_bytes:
                yield writer.rows()
                held = 0
        yield writer.rows()

    def spans(values: list[bytes]) -> Iterator[pa.RecordBatch]:
        pieces, settled = unpacked_runs(values)
        for found in (settled, *resolve(pieces)):
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found.T], ["doc_id", "begin", "end"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, values = None, []
        for batch in batches:
            for bucket, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if bucket != current and values:
                    yield from spans(values)
                    values = []
                current = bucket
                values.append(value)
        if values:
            yield from spans(values)

    sent = known.mapInArrow(send, "bucket long, runs binary")
    return (
        sent.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(settle, "doc_id long, begin long, end long")
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the sorted spans of each document (null where it has none)."""
    by_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    return docs.join(by_doc, "doc_id", "left")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    runs: list[tuple[int, int]] = []
    for span in spans or ():
        begin, end = span["begin"], span["end"]
        if runs and begin <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((begin, end))
    return runs
