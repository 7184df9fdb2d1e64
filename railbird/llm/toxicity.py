"""Toxicity of texts by a linear classifier over character n-grams scaled with naive Bayes log-count ratios.

A text's features are the distinct n-grams of its lower-cased UTF-8 bytes, hashed into a fixed number of slots.
Each carries the log ratio of how often toxic and clean training texts hold it, and logistic regression learns a
weight for it on top.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.tables import document_chunks, keep_rows, texts

ORDERS = (3, 4, 5)
SLOT_BITS = 18
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_slots(text: bytes, last_seen: np.ndarray) -> np.ndarray:
    """The distinct slots of the text's n-grams.  ``last_seen`` is scratch space with one entry per slot."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint64)
    code, found = data, []
    for order in range(2, max(ORDERS) + 1):
        if len(data) < order:
            break
        code = (code[:-1] << np.uint64(8)) | data[order - 1 :]
        if order in ORDERS:
            found.append(((code + np.uint64(order)) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
    if not found:
        return np.empty(0, np.int32)
    slots = np.concatenate(found)
    order_seen = np.arange(len(slots), dtype=np.int32)
    last_seen[slots] = order_seen
    return slots[last_seen[slots] == order_seen]  # each slot's last mention


@dataclass
class ToxicityModel:
    """Log-count ratios and weights by slot.  A few megabytes whatever the size of the corpus."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float

    def score(self, slots: np.ndarray) -> float:
        values = self.ratio[slots]
        scale = float(np.sqrt(values @ values)) or 1.0
        return float(1 / (1 + np.exp(-(float(self.weight[slots] @ values) / scale + self.bias))))


def train(samples: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.5) -> ToxicityModel:
    """Fit the ratios, then the weights by stochastic gradient steps with a step size of its own for each slot.

    Without samples, or with samples of one label only, the bias alone tells the share of toxic ones.
    """
    slots_in_all = 1 << SLOT_BITS
    scratch = np.zeros(slots_in_all, np.int32)
    rows = [ngram_slots(s, scratch) for s in samples]
    toxic, clean = np.ones(slots_in_all), np.ones(slots_in_all)
    for slots, label in zip(rows, labels, strict=True):
        (toxic if label else clean)[slots] += 1
    positives = float(labels.sum())
    negatives = len(labels) - positives
    ratio = np.log((toxic / (positives + 2)) / (clean / (negatives + 2))).astype(np.float32)
    model = ToxicityModel(ratio, np.zeros(slots_in_all, np.float32), float(np.log((positives + 1) / (negatives + 1))))
    if not positives or not negatives:
        return model
    slope, bias_slope = np.full(slots_in_all, 1e-8, np.float32), 1e-8
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots = rows[i]
            error = model.score(slots) - labels[i]
            values = ratio[slots]
            step = np.float32(error / (float(np.sqrt(values @ values)) or 1.0)) * values
            slope[slots] += step * step
            model.weight[slots] -= rate * step / np.sqrt(slope[slots])
            bias_slope += error * error
            model.bias -= rate * error / float(np.sqrt(bias_slope))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_samples: int = 5000) -> ToxicityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``max_samples`` labelled documents are used, those with the smallest hashes of their ids, so the
    training set and its cost stay bounded.  Rows with a null id or label are passed over; of several labels for
    one document the highest counts.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_samples)
    )
    rows = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()  # max_samples rows at most
    rows = rows.sort_values("doc_id", kind="stable")
    return train([t.encode() for t in rows["text"]], rows["toxic"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every document over its whole text; a score near 1 means toxic.

    Null and empty texts have no n-grams and get the score of the bias.  Nothing is shuffled.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.zeros(1 << SLOT_BITS, np.int32)
        for ids, parts in document_chunks(batches, 8 << 20):
            scores = [model.score(ngram_slots(p, scratch)) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts(docs).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    Each row is scored where it is read, over its whole text.
    """

    def make_test() -> Callable[[bytes], bool]:
        scratch = np.zeros(1 << SLOT_BITS, np.int32)
        return lambda text: model.score(ngram_slots(text, scratch)) < threshold

    return keep_rows(docs, make_test)
