"""Removal of word passages that occur more than once in the corpus, wherever the copies are.

Consecutive windows of words that share a minimiser travel to its bucket as one packed string.  In the bucket, runs
with the same minimiser meet, and sorting their windows counts each exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railbird.llm.superkmers import BucketWriter, Pieces, RangeHashes, merged, minimiser_runs, repeated_spans, with_spans
from railbird.llm.tables import texts

FRAGMENT = 3


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text whose words are joined by single spaces."""
    spaces = np.flatnonzero(data == 32)
    return np.append(0, spaces + 1), np.append(spaces, len(data))


def repeated_windows(pieces: Pieces, window: int) -> Iterator[np.ndarray]:
    """Spans, in words, of the bucket's windows that occur more than once."""
    by_fragment: dict[bytes, list[int]] = defaultdict(list)
    text, at = pieces.text, pieces.at.tolist()
    for i, skip in enumerate(pieces.anchor.tolist()):
        words = text[at[i] + skip : at[i + 1]].split(b" ", FRAGMENT)[:FRAGMENT]
        by_fragment[b" ".join(words)].append(i)
    doc, start, count = pieces.doc.tolist(), pieces.start.tolist(), pieces.windows.tolist()
    spans = []
    for runs in by_fragment.values():
        if len(runs) == 1:
            continue
        distinct: dict[bytes, int] = {}
        for i in runs:
            run = text[at[i] : at[i + 1]]
            seen = distinct.setdefault(run, i)
            if seen != i:
                spans.append((doc[i], start[i], start[i] + count[i] + window - 1))
                spans.append((doc[seen], start[seen], start[seen] + count[i] + window - 1))
        if len(distinct) == 1:
            continue
        windows = []
        for run, i in distinct.items():
            begins, ends = (b.tolist() for b in word_bounds(np.frombuffer(run, np.uint8)))
            windows += [(run[begins[w] : ends[w + window - 1]], i, w) for w in range(count[i])]
        windows.sort()
        for (a, i, v), (b, j, w) in zip(windows, windows[1:], strict=False):
            if a == b:
                spans.append((doc[i], start[i] + v, start[i] + v + window))
                spans.append((doc[j], start[j] + w, start[j] + w + window))
    yield np.array(sorted(set(spans)), np.int64).reshape(-1, 3)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bucket_bytes: int = 12 << 20, chunk_bytes: int = 12 << 20
) -> DataFrame:
    """Cut every word that lies in ``window`` consecutive words which also start anywhere else in the corpus.

    All occurrences go, the first included; windows never cross documents and are judged on the input.  Returns
    ``doc_id``, ``n_words``, ``kept`` (the words that remain, joined by single spaces, as UTF-8) and ``removed`` (the
    maximal spans cut, in words).

    Null texts have no words.  A row without ``doc_id`` is returned whole and removes nothing.  Rows that are stored
    twice repeat each other and lose all that a window covers.  Other columns of ``docs`` are not read.
    """
    source = texts(docs)

    def cut(ids: list[int], parts: list[bytes], writer: BucketWriter) -> None:
        own, words = [], []
        for doc, part in zip(ids, parts, strict=True):
            found = part.split()
            if len(found) >= window:
                own.append(doc)
                words.append(found)
        if not own:
            return
        data = b" ".join([b" ".join(w) for w in words])
        array = np.frombuffer(data, np.uint8)
        begins, ends = word_bounds(array)
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        hashes = RangeHashes(array)(begins[: len(begins) - FRAGMENT + 1], ends[FRAGMENT - 1 :])
        runs = minimiser_runs(hashes, bounds, window, FRAGMENT)
        owner = np.searchsorted(bounds, runs.first, "right") - 1
        low, high = begins[runs.first], ends[runs.first + runs.windows + window - 2]
        columns = (owner, runs.first - bounds[owner], runs.windows, begins[runs.anchor] - low, runs.key, low, high)
        for o, start, windows, anchor, key, a, b in zip(*(c.tolist() for c in columns), strict=True):
            writer.add(own[o], start, windows, anchor, key, data[a:b])

    def decide(first: tuple, later: tuple, windows: int) -> list[tuple[int, int, int]]:
        return [(doc, start, start + windows + window - 1) for doc, start, *_ in (first, later)]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [merged(s) for s in batch.column(2).to_pylist()]
            totals, kept = [], []
            for value, spans in zip(batch.column(1).cast(pa.binary()), removed, strict=True):
                words, at, parts = value.as_py().split(), 0, []
                for begin, end in spans:
                    parts += words[at:begin]
                    at = end
                totals.append(len(words))
                kept.append(b" ".join([*parts, *words[at:]]))
            spans = pa.array([[{"begin": b, "end": e} for b, e in s] for s in removed], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(kept, pa.binary()), spans], ["doc_id", "n_words", "kept", "removed"])

    spans = repeated_spans(source, cut, decide, lambda pieces: repeated_windows(pieces, window), bucket_bytes, chunk_bytes)
    return with_spans(source, spans).mapInArrow(
        keep, "doc_id long, n_words long, kept binary, removed array<struct<begin: long, end: long>>"
    )
