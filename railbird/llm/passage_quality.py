"""Quality of texts by attention over their passages, learned from labels of whole documents.

A document is a bag of passages of which a few may give it away.  Each passage is encoded from the frequencies of its
byte pairs and how much it repeats itself.  Gated attention weighs the passages against each other, and the document is scored by their weighted sum.
Only documents carry labels: which passages matter is learned along with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.tables import document_chunks, texts

PASSAGE = 1024  #: bytes of a passage
SLOTS = 1 << 10  #: hashed byte pairs
CODE = 24  #: values that encode a passage
GATE = 16  #: hidden values of the attention
MIX = np.uint32(2654435761)


def repeated_share(pairs: np.ndarray) -> np.ndarray:
    """For each row of byte pairs the share of its six-byte strings that it holds before."""
    if pairs.shape[1] < 6:
        return np.zeros(len(pairs))
    ordered = np.sort(pairs[:, :-4] + pairs[:, 2:-2] * np.uint32(31) + pairs[:, 4:] * np.uint32(961), axis=1)
    return (ordered[:, 1:] == ordered[:, :-1]).mean(1)


def padded(text: bytes) -> bytes:
    """The text between two spaces, so that the empty text has a byte pair too."""
    return b" " + text + b" "


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage: roots of the shares of byte pairs, and the share of six-byte strings that repeat in it.

    A passage has ``PASSAGE`` byte pairs, the last one what is left.  The text needs two bytes at least.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = (data[:-1] << np.uint32(8) | data[1:]) * MIX
    whole, rest = divmod(len(pairs), PASSAGE)
    passages = np.arange(len(pairs)) // PASSAGE
    n = whole + (rest > 0)
    counts = np.bincount(passages * SLOTS + (pairs >> np.uint32(22)), minlength=n * SLOTS).reshape(n, SLOTS)
    features = np.empty((n, SLOTS + 1), np.float32)
    np.sqrt(counts / counts.sum(1, keepdims=True), out=features[:, :SLOTS], casting="same_kind")
    features[:whole, SLOTS] = repeated_share(pairs[: whole * PASSAGE].reshape(whole, PASSAGE))
    if rest:
        features[whole, SLOTS] = repeated_share(pairs[None, whole * PASSAGE :])[0]
    return features


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionPool:
    """The weights: encoder ``e``, attention ``v`` with gate ``u`` and ``a``, classifier ``c``.  About 100 KB."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"e": (SLOTS + 1, CODE), "eb": (CODE,), "v": (CODE, GATE), "u": (CODE, GATE), "a": (GATE,), "c": (CODE,), "cb": (1,)}
        self.w = {k: (draw.normal(0, 1 / np.sqrt(CODE), s) if len(s) > 1 or k in "ac" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.w["e"] + self.w["eb"])

    def pool(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of the bags that begin at ``starts``, and what their gradient needs."""
        value, gate = np.tanh(codes @ self.w["v"]), sigmoid(codes @ self.w["u"])
        sizes = np.diff(np.append(starts, len(codes)))
        energy = (value * gate) @ self.w["a"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bags = np.add.reduceat(codes * weight[:, None], starts)
        return sigmoid(bags @ self.w["c"] + self.w["cb"]), bags, weight, value, gate, sizes

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a batch of bags."""
        codes = self.encode(features)
        scores, bags, weight, value, gate, sizes = self.pool(codes, starts)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        to_bag = np.repeat(error[:, None] * self.w["c"], sizes, axis=0)
        # The softmax passes on how much a passage differs from its bag.
        to_energy = weight * ((codes - np.repeat(bags, sizes, axis=0)) * to_bag).sum(1)
        to_value = to_energy[:, None] * self.w["a"] * gate * (1 - value**2)
        to_gate = to_energy[:, None] * self.w["a"] * value * gate * (1 - gate)
        to_code = (to_bag * weight[:, None] + to_value @ self.w["v"].T + to_gate @ self.w["u"].T) * (1 - codes**2)
        return {
            "e": features.T @ to_code, "eb": to_code.sum(0), "v": codes.T @ to_value, "u": codes.T @ to_gate,
            "a": (value * gate).T @ to_energy, "c": bags.T @ error, "cb": error.sum(keepdims=True),
        }

    def score(self, text: bytes, at_once: int = 2048) -> float:
        """The score of a whole text.  A long one is encoded ``at_once`` passages at a time."""
        text, step = padded(text), at_once * PASSAGE
        codes = [self.encode(passage_features(text[i : i + step + 1])) for i in range(0, len(text) - 1, step)]
        return float(self.pool(np.concatenate(codes), np.zeros(1, np.int64))[0][0])


def train(samples: list[bytes], labels: np.ndarray, epochs: int = 12, min_steps: int = 600, batch: int = 32, rate: float = 3e-3) -> AttentionPool:
    """Fit all weights together, by Adam steps over batches of whole documents.

    The samples are gone through ``epochs`` times, a few of them more often, until ``min_steps`` steps are made.

    Without samples the score of any text stays near one half; with one label only it goes towards that label.
    """
    model, draw = AttentionPool(), np.random.default_rng(1)
    mean, square = ({k: np.zeros_like(w) for k, w in model.w.items()} for _ in range(2))
    step = 0
    for _ in range(max(epochs, min_steps * batch // len(samples)) if samples else 0):
        order = draw.permutation(len(samples))
        for i in range(0, len(order), batch):
            chosen, step = order[i : i + batch], step + 1
            bags = [passage_features(padded(samples[j])) for j in chosen]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            for k, g in model.gradients(np.concatenate(bags), starts, labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model.w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_samples: int = 5000) -> AttentionPool:
    """Train on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    At most ``max_samples`` labelled documents are used, those with the smallest hashes of their ids, so the training
    set and its cost stay bounded.  Rows with a null id or label are passed over; of several labels for one document
    the lowest counts.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_samples)
    )
    rows = texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toPandas()  # max_samples rows at most
    rows = rows.sort_values(["doc_id", "text"], kind="stable")
    return train([t.encode() for t in rows["text"]], rows["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: AttentionPool) -> DataFrame:
    """``(doc_id, score)`` for every document over its whole text; a score near 1 means good.

    Null and empty texts are scored as one empty passage, repeated rows each.  Nothing is shuffled.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, parts in document_chunks(batches, 8 << 20):
            scores = [model.score(p) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts(docs).mapInArrow(score, "doc_id long, score double")
