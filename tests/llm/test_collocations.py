"""Phrases against counts of every phrase in a loop."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from rows import documents, odd_texts, prose

from railbird.llm import collocations as C


def brute_force(rows, min_count, max_words, top, percent):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            own.update(tuple(tokens[i : i + k]) for k in range(1, max_words + 1) for i in range(len(tokens) - k + 1))
    for lang, own in counts.items():
        n, found, kept = words[lang], {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}, []
        for p, a in found.items():
            longer = [f for q, f in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f >= percent * a for f in longer):
                continue
            score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 1 << 12}, {"trie_phrases": 50, "absorbed_percent": 60, "top": 20}])
def test_collocations_equal_brute_force(spark, options):
    draw = random.Random(3)
    common = ["the cat sat on the mat", "New York", "Éa  ça\tva", "of the", "in the end, of the day", "it was not the", "a\x1cb c"]
    texts = odd_texts() + [" ".join(draw.choices(common + prose(12, 5).split(), k=60)) + draw.choice(".!\n ") for _ in range(150)]
    docs = documents(spark, texts).repartition(5)
    rows = [(r.lang, r.text) for r in docs.collect()]
    found = C.find_collocations(docs, min_count=12, **options).collect()
    expected = list(brute_force(rows, 12, 5, options.get("top", 2000), options.get("absorbed_percent", 100)))
    assert len(expected) > 30
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_no_phrases(spark):
    docs = documents(spark, ["one two", None, ""])
    assert C.find_collocations(docs).collect() == []
    assert C.find_collocations(docs.limit(0)).collect() == []


def test_trie_holds_exactly_its_phrases():
    draw = random.Random(1)
    phrases = sorted({(lang, " ".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 5)))) for lang in "xy" for _ in range(800)})
    trie = C.build_trie([(lang, phrase, i) for i, (lang, phrase) in enumerate(phrases)])
    numbers = {w: i for i, w in enumerate(trie.words, 1)}
    ends = dict(zip(trie.accepting.tolist(), trie.number.tolist(), strict=True))
    assert len(ends) == len(phrases)
    states = {(lang,): root for lang, root in trie.roots.items()}
    for i, (lang, phrase) in enumerate(phrases):
        state = trie.roots[lang]
        for depth, word in enumerate(phrase.split(" "), 1):
            reached = int(trie.base[state]) + numbers[word.encode()]
            assert trie.check[reached] == state
            state = reached
            assert states.setdefault((lang, *phrase.split(" ")[:depth]), state) == state
        assert ends[state] == i
    reachable = sum(trie.check >= 0)
    assert reachable == len(states) - 2 == len(set(states.values())) - 2


def test_counts_are_added_up_in_parts():
    rows = [(random.Random(i).choice("abcdefgh"), i) for i in range(300)]
    batches = (pa.record_batch({"phrase": [p], "n": [n]}) for p, n in rows)
    found, expected = Counter(), Counter()
    held = C.HeldCounts(max_rows=9)
    parts = [b for batch in batches for b in held.add(batch)] + held.summed()
    for batch in parts:
        for row in batch.to_pylist():
            found[row["phrase"]] += row["n"]
    for p, n in rows:
        expected[p] += n
    assert found == expected and C.HeldCounts().summed() == []


def test_rare_phrases_of_frequent_pairs_are_not_listed():
    draw = random.Random(5)
    text = " ".join(draw.choices([chr(97 + i) for i in range(20)], k=60_000))  # all 400 pairs are frequent, no triple is
    batches = [pa.record_batch({"lang": ["en"], "text": [text]})]
    frequent = np.zeros((1 << C.FILTER_BITS) // 8, np.uint8)
    packs = pa.Table.from_batches(C.short_phrase_counter(5, 3)(iter(batches)))
    for bucket in range(3):
        rows = packs.filter((pc.field("bucket") == bucket) & pc.field("lang").is_null())
        for found in C.short_phrase_adder(50)(rows)["hash"].to_pylist():
            bit = found & ((1 << C.FILTER_BITS) - 1)
            frequent[bit >> 3] |= 1 << (bit & 7)
    listed = [row for batch in C.phrase_counter(frequent, 5)(iter(batches)) for row in batch.to_pylist()]
    assert sum(len(row["phrase"].split(" ")) == 2 for row in listed) == 400
    assert len(listed) < 410
