"""Scoring documents with a language model: how likely each text is, beside word frequencies of the corpus.

A self-attention model learns from all texts to learn from and scores every text.  Tasks train it side by side on
their own texts, and their weights are averaged from time to time.  The frequencies come from the same texts.  They are
never gathered in one place: each chunk of documents sends its distinct words to buckets, and gets the corpus counts of
these words back.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.llm.attention import END, JOIN, SIDE, WINDOW, AttentionModel, first_state, model_of, train_attention
from railbird.llm.subwords import PIECES, merge_ranks, piece_encoder
from railbird.llm.superkmers import bucket_count, packed, unpacked
from railbird.llm.tables import document_chunks, ranges, texts
from railbird.session import scratch_path

NO_ID = np.iinfo(np.int64).min
SLICES = 64  #: parts in which the weights are averaged, so that no task holds all weights of all tasks
FAN_IN = 64  #: states that are averaged at once; the averages of more tasks are averaged again
STATES = "slice long, task long, seen long, value binary"
STORED = "chunk long, bucket long, value binary, tokens long, words long"


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in lower case (A to Z only), then its end, for which the empty word stands."""
    return [*text.lower().split(), b""]


class SubwordWords:
    """Subword ids of words, one after another with the length of each.

    Different words have different ids, and so have different texts: every character is part of a piece, a piece's last
    id shows that it ends, and ``JOIN`` stands between the pieces of one word.
    """

    def __init__(self, vocabulary: str):
        ranks = merge_ranks(vocabulary, JOIN)
        self.encode = piece_encoder(ranks, rf"{PIECES}|\s+")
        self.ends = {rank for piece, rank in ranks.items() if piece.endswith(b"\n")}

    def _word(self, word: bytes) -> list[int]:
        ids: list[int] = []
        for i in self.encode(word.decode("utf-8", "replace")):
            ids += (i, JOIN) if i in self.ends else (i,)
        return ids[:-1]

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._word(w) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int64, int(sizes.sum())), sizes


def numbered(parts: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct tokens of some texts, and each text as places in that list."""
    numbers: dict[bytes, int] = {}
    each = [np.array([numbers.setdefault(w, len(numbers)) for w in tokens(p)], np.int64) for p in parts]
    return list(numbers), each


def save_windows(docs: DataFrame, vocabulary: str, rounds: int, chunk_bytes: int) -> DataFrame:
    """``(windows, round)``: the texts as windows of subword ids, each of which is in one round, saved by round.

    Texts follow one another with an end between them.  Every id is to be predicted in exactly one window.  Each round
    gets windows from all over the texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, draw = SubwordWords(vocabulary), np.random.default_rng(TaskContext.get().partitionId())
        for _, parts in document_chunks(batches, chunk_bytes):
            words, each = numbered(parts)
            ids, sizes = subwords(words)
            at = np.cumsum(sizes) - sizes
            ending = words.index(b"")
            at[ending], sizes[ending] = len(ids), 1
            flat = np.concatenate(each)
            line = np.append(ids, END).astype(np.uint16)[ranges(at[flat], sizes[flat])]
            count = -(-len(line) // WINDOW)
            line = np.concatenate([[END], line, np.full(count * WINDOW - len(line), END)]).astype("<u2")
            shares = np.array_split(draw.permutation(count), rounds)
            values = [line[share[:, None] * WINDOW + np.arange(WINDOW + 1)].tobytes() for share in shares]
            places = draw.permutation(rounds)  # else short chunks would all go to the first rounds
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary()), pa.array(places, pa.int32())], ["windows", "round"])

    saved = scratch_path(docs.sparkSession, "windows")
    texts(docs).mapInArrow(cut, "windows binary, round int").where("length(windows) > 0").write.partitionBy("round").parquet(saved)
    return docs.sparkSession.read.schema("windows binary, round int").parquet(saved)


def _windows(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2").reshape(-1, WINDOW + 1)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SIDE * SIDE, np.int64)
    for batch in batches:
        counts += np.bincount(_windows(batch)[:, 1:].ravel(), minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["id", "n"])


def _average(parts: pa.Table) -> pa.Table:
    """The mean of a slice of some tasks' states, weighted by the windows that each has seen, for further averaging."""
    parts = parts.sort_by("task")  # sums of floats depend on their order
    total, seen = 0.0, sum(parts["seen"].to_pylist())
    for count, value in zip(parts["seen"].to_pylist(), parts["value"], strict=True):
        total = total + np.frombuffer(value.as_py(), np.float32).astype(np.float64) * (count / seen)
    group = pa.array([parts["task"][0].as_py() // FAN_IN])
    mean = pa.array([total.astype(np.float32).tobytes()], pa.binary())
    return pa.table({"slice": parts["slice"][:1], "task": group, "seen": pa.array([seen]), "value": mean})


def mean_state(states: DataFrame, tasks: int) -> dict[int, bytes]:
    """The mean of the states of ``tasks`` tasks by slice; no task holds more than ``FAN_IN`` parts."""
    while True:
        states = states.groupBy("slice", F.floor(F.col("task") / FAN_IN)).applyInArrow(_average, STATES)
        tasks = -(-tasks // FAN_IN)
        if tasks <= 1:
            return {row["slice"]: row["value"] for row in states.collect()}


def fit_language_model(
    docs: DataFrame, vocabulary: str, steps: int = 4000, rounds: int = 12, batch: int = 32, rate: float = 1e-2, chunk_bytes: int = 16 << 20
) -> AttentionModel:
    """Train on the whole texts of all ``docs``.

    In each round every task starts from the same weights and takes gradient steps over its own windows, ``batch`` at
    a time; then the weights are averaged.  More input means more tasks and more windows, not more rounds.  Every
    window is read equally often: once, or as often as it takes to make ``steps`` steps from a small input.
    """
    windows = save_windows(docs, vocabulary, rounds, chunk_bytes)
    counts = np.zeros(SIDE * SIDE, np.int64)
    for number, n in windows.select("windows").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[number] = n
    state, total = first_state(counts), int(counts.sum()) // WINDOW
    if not total:
        return model_of(state)
    passes = -(-steps * batch // total)
    shares, repeats = min(passes, rounds), -(-passes // rounds)
    tasks = max(1, total * shares * repeats // (steps * batch))  # so each takes steps / rounds in a round at least

    for current in range(rounds):
        pace = rate * (1 - 0.95 * current / max(1, rounds - 1))

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = state, pace: float = pace, current: int = current) -> Iterator[pa.RecordBatch]:
            task, own, seen = TaskContext.get().partitionId(), start.copy(), 0
            draw = np.random.default_rng((current, task))
            for found in batches:
                held = _windows(found)
                seen += len(held)
                count = max(1, round(len(held) / batch))
                parts = (p for _ in range(repeats) for p in np.array_split(draw.permutation(len(held)), count))
                train_attention(own, (held[p].astype(np.int64) for p in parts), pace)
            if seen:
                values = [v.tobytes() for v in np.array_split(own.ravel(), SLICES)]
                columns = (range(SLICES), [task] * SLICES, [seen] * SLICES)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(values, pa.binary())], ["slice", "task", "seen", "value"])

        own_share = windows.where(F.col("round").isin([(current * shares + i) % rounds for i in range(shares)])).select("windows")
        learned = own_share.coalesce(tasks).mapInArrow(learn, STATES)
        means = mean_state(learned, tasks)
        if means:
            state = np.frombuffer(b"".join(means[i] for i in range(SLICES)), np.float32).reshape(state.shape)
    return model_of(state)


def _count_words(spans: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers each chunk's words of a bucket with their counts in all chunks, and adds the bucket's totals."""

    def answer(bucket: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        total: Counter = Counter()
        for _, value in rows:
            words, counts = unpacked(value)
            for word, count in zip(words.split(b"\n"), counts.tolist(), strict=True):
                total[word] += count
        values = [packed(np.array([total[w] for w in unpacked(value)[0].split(b"\n")], np.int64)) for _, value in rows]
        known = [c for c in total.values() if c]
        columns = ([*(chunk for chunk, _ in rows), None], [bucket] * (len(rows) + 1), [*values, None])
        totals = ([None] * len(rows) + [sum(known)], [None] * len(rows) + [len(known)])
        types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((*columns, *totals), types, strict=True)], [f.split()[0] for f in STORED.split(", ")])

    current, rows = None, []
    for batch in spans:
        for chunk, bucket, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if bucket != current and rows:
                yield answer(current, rows)
                rows = []
            current = bucket
            rows.append((chunk, value))
    if rows:
        yield answer(current, rows)


def score_texts(
    docs: DataFrame, learn: Column, model: AttentionModel, vocabulary: str, bucket_bytes: int = 64 << 20, chunk_bytes: int = 16 << 20
) -> DataFrame:
    """Word statistics and scores of every document over its whole text.

    Tokens are words and one end per text.  ``base_score`` is the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over
    them, where a token occurs ``c`` times among the ``N`` tokens, ``V`` distinct ones, of the rows for which
    ``learn`` holds; ``n_known`` tokens have ``c`` above 0.  ``score`` is the log10 probability that ``model`` gives the
    text.

    Texts are read once; after that only distinct words, their counts and compact word numbers of each document are
    saved and shuffled.  Null texts are empty and have an end only.  Rows without ``doc_id`` are scored; rows with a
    null ``learn`` are not learned from; repeated rows count each.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession

    buckets = bucket_count(docs, bucket_bytes)
    source = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn")).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, chunk = SubwordWords(vocabulary), TaskContext.get().partitionId() << 40
        for docs, parts in document_chunks(batches, chunk_bytes):
            words, each = numbered(parts)
            ids, sizes = subwords(words)
            at, scores = np.cumsum(sizes) - sizes, []
            for first in range(0, len(each), 64):
                group = each[first : first + 64]
                flat, length = np.concatenate(group), np.array([len(g) for g in group])
                ends = np.cumsum(sizes[flat])[np.cumsum(length) - 1]
                scores.append(model.score(ids[ranges(at[flat], sizes[flat])], np.append(0, ends)))
            place = np.array([zlib.crc32(w) % buckets for w in words])
            order = np.argsort(place, kind="stable")
            renumbered = np.empty(len(words), np.int64)
            renumbered[order] = np.arange(len(words))
            learned = np.bincount(np.concatenate([np.empty(0, np.int64), *(e for e, d in zip(each, docs, strict=True) if d["learn"])]), minlength=len(words))
            rows = []
            used, heads = np.unique(place[order], return_index=True)
            for bucket, own in zip(used.tolist(), np.split(order, heads[1:]), strict=True):
                rows.append((chunk, bucket, packed(b"\n".join([words[i] for i in own.tolist()]), learned[own])))
            distinct = [np.unique(renumbered[e], return_counts=True) for e in each]
            columns = (
                np.array([NO_ID if d["id"] is None else d["id"] for d in docs], np.int64),
                np.array([len(d[0]) for d in distinct], np.int64),
                np.concatenate([d[0] for d in distinct]),
                np.concatenate([d[1] for d in distinct]).astype(np.int64),
                np.concatenate(scores).view(np.int64),
            )
            rows.append((chunk, buckets, packed(*columns)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["chunk", "bucket", "value"])
            chunk += 1

    saved, counted = scratch_path(spark, "chunks"), scratch_path(spark, "counts")
    source.mapInArrow(read, "chunk long, bucket long, value binary").write.parquet(saved)
    chunks = spark.read.parquet(saved)
    words = chunks.where(F.col("bucket") < buckets)
    words.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_count_words, STORED).write.parquet(counted)
    counts = spark.read.parquet(counted)
    all_tokens, all_words = (int(n or 0) for n in counts.agg(F.sum("tokens"), F.sum("words")).first())
    below = np.log10(all_tokens + 0.5 * (all_words + 1))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in batches:
            for bucket, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if bucket < buckets:
                    found += unpacked(value)
                    continue
                known = np.concatenate(found)
                found = []
                doc, sizes, words, times, scores = unpacked(value)
                heads = np.cumsum(sizes) - sizes
                count = known[words]
                columns = [
                    pa.array(doc, mask=doc == NO_ID),
                    pa.array(np.add.reduceat(times, heads)),
                    pa.array(np.add.reduceat(times * (count > 0), heads)),
                    pa.array(np.add.reduceat(times * (np.log10(count + 0.5) - below), heads)),
                    pa.array(scores.view(np.float64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    answers = counts.where("chunk is not null").select("chunk", "bucket", "value")
    return (
        answers.unionByName(chunks.where(F.col("bucket") == buckets))
        .repartition("chunk")
        .sortWithinPartitions("chunk", "bucket")
        .mapInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        .withColumn("train_tokens", F.lit(all_tokens).cast("long"))
    )
