"""Removal of repeated strings and passages, and near-duplicate groups, against brute force."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from rows import documents, odd_texts, prose

from railbird.llm import passages, simhash, suffixes
from railbird.llm.components import components
from railbird.llm.superkmers import packed, unpacked_runs


def brute_strings(texts, window):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - window + 1):
            if data[at : at + window] in seen:
                cut[at : at + window] = b"\1" * window
            seen.add(data[at : at + window])
        kept.append(bytes(c for c, gone in zip(data, cut, strict=True) if not gone))
    return kept


def test_earlier_strings(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in suffixes.remove_earlier_strings(docs).collect()}
    expected = brute_strings(texts, 100)
    assert [bytes(found[i].kept) for i in range(1, len(texts) + 1)] == expected
    for row in found.values():
        assert sum(s.end - s.begin for s in row.removed) == len(row.text) - len(row.kept)
    cut = {r.doc_id: r for r in suffixes.cut_earlier_strings(docs).collect()}
    assert cut[2].text is None and cut[5].spans == "x"
    assert [cut[i].text or "" for i in cut] == [expected[i - 1].decode("utf-8", "ignore") for i in cut]


def test_earlier_strings_of_few_letters(spark):
    texts = [prose(60, 9).replace("t", "e").replace("h", "e"), "ab" * 200 + "c" * 150, "ab" * 180, "b" + "ab" * 90 + "c" * 120]
    found = {r.doc_id: bytes(r.kept) for r in suffixes.remove_earlier_strings(documents(spark, texts), 62).collect()}
    assert [found[i] for i in sorted(found)] == brute_strings(texts, 62)


def test_repeated_passages(spark):
    texts = odd_texts()
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for w in words:
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append(b" ".join(x for i, x in enumerate(w) if i not in gone))
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [bytes(found[i].kept) for i in range(1, len(texts) + 1)] == expected
    assert [found[i].n_words for i in range(1, len(texts) + 1)] == [len(w) for w in words]


@pytest.mark.parametrize("operator", [suffixes.remove_earlier_strings, passages.remove_repeated_passages, simhash.near_duplicates])
def test_empty_table_and_missing_ids(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    one = documents(spark, [prose(200, 1), prose(200, 1)]).selectExpr("nullif(doc_id, 2) doc_id", "text")
    assert operator(one).count() == 2


def test_near_duplicates(spark):
    texts = odd_texts() + [prose(2000, 20).replace("thth", w, 3) for w in ("thth", "x", "y", "z")]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    lowest = {i: i for i in prints}
    for _ in prints:
        lowest = {i: min(lowest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == lowest


def test_links_of_groups_in_parts(spark):
    near = [1 << a | 1 << b for a in range(40) for b in range(a)]
    rows = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    links = simhash.link_fingerprints(rows, 4, group_limit=100)
    assert {r.component for r in components(links).collect()} == {min(near)}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (5, 5), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(51)} | {60: 60, 70: 60}


def test_unpacked_runs_hold_their_text_once():
    """Text made up for the test: random bytes, sent by eight chunks."""
    chunks = [np.random.default_rng(i).bytes(1 << 20) for i in range(8)]
    one = np.ones(1, np.int64)
    values = [packed(one * i, one, one, one, one * len(text), text, *np.empty((3, 0), np.int64)) for i, text in enumerate(chunks)]
    tracemalloc.start()
    pieces, settled = unpacked_runs(values)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert pieces.text == b"".join(chunks) and pieces.doc.tolist() == list(range(8)) and len(settled) == 0
    assert not values and held < 1.1 * len(pieces.text)
