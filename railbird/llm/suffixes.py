"""Removal of byte strings that occur earlier in the corpus, by sorting suffixes bucket by bucket.

Two suffixes that share their first ``window`` bytes have a long tie.  Instead of comparing such ties byte by byte,
the sort ranks a sample of the suffixes beforehand: those at positions whose remainder modulo 31 is in a difference
cover.  For any two positions there is an offset below 31 that takes both into the sample, so after the first 31
bytes one comparison of ranks decides.  The suffixes are sorted one bucket at a time, which bounds the memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.superkmers import BucketWriter, Pieces, merged, minimiser_runs, repeated_spans, with_spans
from railbird.llm.tables import ranges, texts

PERIOD = 31
#: Every remainder modulo 31 is a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
FRAGMENT = 12
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
#: About so many bytes of text have their suffixes sorted at once.
SORTED_BYTES = 1 << 20
SPAN_SCHEMA = "array<struct<begin: long, end: long>>"


def _shared_offsets() -> np.ndarray:
    """For each two remainders, the smallest offset that takes both into the cover."""
    inside = np.isin(np.arange(PERIOD), COVER)
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            table[a, b] = next(d for d in range(PERIOD) if inside[(a + d) % PERIOD] and inside[(b + d) % PERIOD])
    return table


OFFSETS = _shared_offsets()


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number, so that numbers sort as the bytes do."""
    value = data.astype(np.uint64)
    for span in (1, 2, 4):
        value = (value[:-span] << np.uint64(8 * span)) | value[span:]
    return value


def fragment_hashes(eight: np.ndarray) -> np.ndarray:
    """Hashes of the 12 bytes from each position."""
    value = eight[4:] >> np.uint64(31)
    value ^= eight[4:]
    value *= MIX[1]
    value += eight[:-4] * MIX[0]
    value ^= value >> np.uint64(32)
    value *= MIX[0]
    return value


def ranked(values: np.ndarray) -> np.ndarray:
    """The rank of each value; equal values have equal ranks."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def string_ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the PERIOD bytes from each position, put together from ranks of shorter strings."""
    ranks = ranked(eight_bytes(data))
    for shift in (8, PERIOD - 16):
        ranks = ranked(ranks[:-shift] << np.uint64(32) | ranks[shift:])
    return ranks


def equal_windows(data: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A label for each window of ``window`` bytes that starts in ``at``; exactly equal windows share theirs."""
    short, depth = string_ranks(data).astype(np.int64), window - PERIOD
    sample = np.flatnonzero(np.isin(np.arange(len(data) - depth + 1) % PERIOD, COVER))
    deep = short[sample]
    for offset in [*range(PERIOD, depth - PERIOD, PERIOD), depth - PERIOD]:
        deep = ranked(deep.astype(np.uint64) << np.uint64(32) | short[sample + offset].astype(np.uint64))
    ranks = np.full(len(data) + PERIOD, -1, np.int64)
    ranks[sample] = deep
    group, tail = short[at], short[at + depth]
    group = ranked(group.astype(np.uint64) << np.uint64(32) | tail.astype(np.uint64)).astype(np.int64)
    labels, pending = np.empty(len(at), np.int64), np.arange(len(at))
    while len(pending):  # quicksort of all groups side by side: what equals its group's pivot is settled
        pending = pending[np.argsort(group[pending], kind="stable")]
        own = group[pending]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sizes = np.diff(np.append(first, len(pending)))
        pivot = np.repeat(pending[first + sizes // 2], sizes)
        offset = OFFSETS[at[pivot] % PERIOD, at[pending] % PERIOD]
        side = ranks[at[pending] + offset] - ranks[at[pivot] + offset]
        side = np.where(side == 0, tail[pending] - tail[pivot], side)
        labels[pending[side == 0]] = pivot[side == 0]
        group[pending] = 2 * np.repeat(np.arange(len(first)), sizes) + (side > 0)
        pending = pending[side != 0]
    return labels


def later_windows(pieces: Pieces, window: int) -> Iterator[np.ndarray]:
    """Spans of the bucket's windows that also start earlier."""
    if not len(pieces.doc):
        return
    text = np.frombuffer(pieces.text, np.uint8)
    heads = pieces.at[:-1] + pieces.anchor
    fragments = text[heads[:, None] + np.arange(FRAGMENT)]
    _, low = np.unique(np.ascontiguousarray(fragments).view(f"V{FRAGMENT}").ravel(), return_inverse=True)

    def shared(which: np.ndarray) -> np.ndarray:
        """The runs that may have a window in common with another.

        Such a window spreads around their fragment, so that half of what it holds beside it lies on one side.
        """
        which = which[np.bincount(low[which], minlength=len(low))[low[which]] > 1]
        half, data = (window - FRAGMENT) // 2, pieces.text
        sides: list[tuple[bytes, bytes]] = []
        for a, h, b in zip(pieces.at[which].tolist(), heads[which].tolist(), pieces.at[which + 1].tolist(), strict=True):
            left, right = h - half, h + FRAGMENT + half
            sides.append((data[left : h + FRAGMENT] if left >= a else b"", data[h:right] if right <= b else b""))
        lefts, rights = Counter(s[0] for s in sides), Counter(s[1] for s in sides)
        lefts[b""] = rights[b""] = 0
        return which[np.array([lefts[a] > 1 or rights[b] > 1 for a, b in sides], bool)]

    candidates = shared(np.arange(len(heads)))
    earliest: dict[bytes, tuple[int, int, int]] = {}
    spans = []
    owners = zip(pieces.doc[candidates].tolist(), pieces.start[candidates].tolist(), candidates.tolist(), strict=True)
    for own, run in zip(owners, pieces.strings(candidates), strict=True):
        seen = earliest.get(run)
        if seen is None:
            earliest[run] = own
            continue
        if own < seen:
            earliest[run] = own
            own, seen = seen, own
        if own[:2] != seen[:2]:
            spans.append((own[0], own[1], own[1] + len(run)))
    yield np.array(spans, np.int64).reshape(-1, 3)

    left = shared(np.sort(np.array([i for _, _, i in earliest.values()], np.int64)))
    left = left[np.argsort(low[left], kind="stable")]
    first = np.flatnonzero(np.append(True, low[left[1:]] != low[left[:-1]]))[: len(left)]
    filled = np.cumsum(np.diff(pieces.at)[left])[first] // SORTED_BYTES
    for block in np.split(left, first[1:][filled[1:] != filled[:-1]]):
        if len(block):
            yield _later_of_block(pieces, text, block, window)


def _later_of_block(pieces: Pieces, text: np.ndarray, left: np.ndarray, window: int) -> np.ndarray:
    """Spans of those windows of the runs ``left`` that start earlier in another or the same of them."""
    sizes, windows = np.diff(pieces.at)[left], pieces.windows[left]
    data = text[ranges(pieces.at[left], sizes)]
    at = ranges(np.cumsum(sizes) - sizes, windows)
    doc, start = np.repeat(pieces.doc[left], windows), ranges(pieces.start[left], windows)
    labels = equal_windows(data, at, window)
    order = np.lexsort((start, doc, labels))
    doc, start, labels = doc[order], start[order], labels[order]
    first = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
    head = np.repeat(first, np.diff(np.append(first, len(labels))))
    later = (doc != doc[head]) | (start != start[head])
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[: len(doc)]
    heads = np.flatnonzero(new)
    return np.stack([doc[heads], start[heads], start[np.append(heads[1:], len(doc))[: len(heads)] - 1] + window], 1)


def earlier_strings(docs: DataFrame, window: int = 100, bucket_bytes: int = 12 << 20, chunk_bytes: int = 12 << 20) -> DataFrame:
    """Spans ``(doc_id, begin, end)``, in bytes, of strings of ``window`` bytes that also start earlier in the corpus.

    Earlier is a smaller ``doc_id``, or the same document and a smaller position; strings never cross documents.
    Spans may overlap.  Rows without ``doc_id`` have no place in the order and take no part.  Rows that share id and
    text are one document stored twice, and neither is the earlier one.
    """
    if window < 2 * PERIOD:
        raise ValueError(f"window must be at least {2 * PERIOD} bytes")

    def cut(ids: list[int], parts: list[bytes], writer: BucketWriter) -> None:
        data = b"".join(parts)
        if len(data) < window:
            return
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        runs = minimiser_runs(fragment_hashes(eight_bytes(np.frombuffer(data, np.uint8))), bounds, window, FRAGMENT)
        owner = np.searchsorted(bounds, runs.first, "right") - 1
        columns = (owner, runs.first - bounds[owner], runs.windows, runs.anchor - runs.first, runs.key, runs.first)
        for o, start, windows, anchor, key, at in zip(*(c.tolist() for c in columns), strict=True):
            writer.add(ids[o], start, windows, anchor, key, data[at : at + windows + window - 1])

    def decide(first: tuple, later: tuple, windows: int) -> list[tuple[int, int, int]]:
        return [(later[0], later[1], later[1] + windows + window - 1)] if first[:2] != later[:2] else []

    return repeated_spans(texts(docs), cut, decide, lambda pieces: later_windows(pieces, window), bucket_bytes, chunk_bytes)


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    at, parts = 0, []
    for begin, end in spans:
        parts.append(data[at:begin])
        at = end
    return b"".join([*parts, data[at:]])


def remove_earlier_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """What is left of each document without its ``earlier_strings``, judged on the input.

    Returns ``doc_id``, ``text`` (the whole UTF-8 bytes), ``kept`` (those that remain) and ``removed`` (the maximal spans
    cut, in bytes).  Null texts are empty; a row without ``doc_id`` is returned whole.  Other columns are not read.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [merged(s) for s in batch.column(2).to_pylist()]
            whole = batch.column(1).cast(pa.binary())
            kept = [_without(value.as_py(), spans) for value, spans in zip(whole, removed, strict=True)]
            spans = pa.array([[{"begin": b, "end": e} for b, e in s] for s in removed], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), whole, pa.array(kept, pa.binary()), spans], ["doc_id", "text", "kept", "removed"])

    joined = with_spans(texts(docs), earlier_strings(docs, window))
    return joined.mapInArrow(keep, f"doc_id long, text binary, kept binary, removed {SPAN_SCHEMA}")


def cut_earlier_strings(docs: DataFrame, window: int = 100) -> DataFrame:
    """The rows of ``docs`` with all their columns, ``text`` without its ``earlier_strings``.

    Characters of which a cut leaves only some bytes go too.  A null text stays null.
    """
    place = [c.lower() for c in docs.columns].index("text")
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            fields = row.flatten()
            found = zip(fields[place].cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True)
            kept = [None if t is None else _without(t, merged(s)).decode("utf-8", "ignore") for t, s in found]
            fields[place] = pa.array(kept, row.type[place].type)
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, fields=list(row.type))], ["row"])

    joined = with_spans(rows, earlier_strings(docs, window)).select("row", "spans")
    return joined.mapInArrow(keep, rows.select("row").schema).select("row.*")
