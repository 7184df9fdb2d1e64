"""Attention over passages: gradients, long texts and held-out accuracy."""

import numpy as np
import pytest
from rows import documents, odd_texts, prose

from railbird.llm import passage_quality as Q


def log_loss(model, features, starts, labels):
    scores = model.pool(model.encode(features), starts)[0]
    return -np.mean(np.where(labels == 1, np.log(scores), np.log(1 - scores)))


def test_gradients_equal_small_differences():
    model, labels = Q.AttentionPool(), np.array([1.0, 0.0, 1.0])
    model.w = {k: w.astype(np.float64) for k, w in model.w.items()}
    bags = [Q.passage_features(Q.padded(prose(n, n).encode())).astype(np.float64) for n in (700, 5, 300)]
    features, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
    for name, slope in model.gradients(features, starts, labels).items():
        place = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            model.w[name][place] += step
            losses.append(log_loss(model, features, starts, labels))
        model.w[name][place] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[place], rel=1e-3)


def test_long_texts_in_parts():
    model = Q.AttentionPool()
    for text in (b"", b"a", prose(3000, 1).encode(), b"x" * 1023, b"x" * 1022, b"x" * 5000):
        assert model.score(text, at_once=2) == pytest.approx(model.score(text), abs=1e-6)


def test_quality_on_held_out_texts(spark):
    # Made-up junk in the middle of long texts stands for low quality.
    junk = [" ".join([w] * 60) for w in ("buy", "click", "free")]
    texts = [prose(200, i) + (" " + junk[i % 3] + " " if i % 4 == 0 else " ") + prose(200, -i) for i in range(400)]
    docs = documents(spark, texts + odd_texts(), 0)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (3, None), (5, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in Q.score_quality(docs, Q.fit_quality(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(odd_texts()) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]) > 0.95


def test_quality_without_rows_or_labels(spark):
    docs = documents(spark, [prose(9, 1), None])
    untrained = Q.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert len(Q.score_quality(docs, untrained).collect()) == 2
    assert Q.score_quality(docs.limit(0), untrained).collect() == []
