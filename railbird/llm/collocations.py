"""Phrases whose words occur together more often than chance, mined per language over whole texts.

A phrase can only be frequent if all pairs and triples of neighbouring words in it are.  Two scans therefore narrow down
what could be frequent: the first adds up hashes of pairs and triples, the second the phrases that consist of frequent
ones alone.  Filtering by pairs only would let ever more rare phrases through as more pairs become frequent in a growing
corpus.  The candidates then go into double-array tries.  Numpy walks all positions of a text through a trie at once, one word
deeper at each level, and counts the states it reaches; the counts of all tasks are added up.

A trie holds a bounded number of phrases, so what is broadcast does not grow with the corpus.  More candidates make
more tries, each with a scan of its own: raise ``min_count`` along with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbird.llm.superkmers import RangeHashes, bucket_count, packed, unpacked
from railbird.llm.tables import document_chunks, ranges
from railbird.session import scratch_path

#: Marks that end a piece of text; phrases do not go past them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
NO_LANGUAGE = "und"
FILTER_BITS = 27  #: size of the filter of frequent pairs and triples: 16 MB
CHUNK = 4 << 20
HASH_BITS = 47  #: enough to tell phrases apart; sorted hashes of this size pack into few bytes
HELD_HASHES = 1 << 21  #: a task packs so many at a time
SHORT = "lang string, bucket long, n long, value binary"
COUNTED = "lang string, hash long, n long"


@dataclass
class Words:
    """The words of some texts: ``data`` with one space between words of a piece, and where each word lies."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray  #: whether the next word follows in the same piece

    def runs(self, links: np.ndarray, length: int) -> np.ndarray:
        """The words from which ``length`` words follow each other with a link between all of them."""
        whole = np.ones(max(len(links) - length + 2, 0), bool)
        for i in range(length - 1):
            whole &= links[i : i + len(whole)]
        return np.flatnonzero(whole)


def words_of(texts: list[bytes]) -> Words:
    data = b"\n".join(texts).lower().translate(PLAIN)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    letters = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = (letters != 32) & (letters != 10)
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    joined = (starts[1:] - ends[:-1] == 1) & (letters[ends[:-1]] == 32)
    return Words(data, starts, ends, joined)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, some megabytes of one language at a time."""
    for languages, parts in document_chunks(batches, CHUNK):
        for language in sorted(set(languages)):
            yield language, words_of([p for own, p in zip(languages, parts, strict=True) if own == language])


def phrase_hashes(language: str, words: Words, hashes: RangeHashes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words from which ``length`` words follow each other in a piece, and a hash of each such phrase."""
    own = np.frombuffer(language.encode().ljust(8, b"\0")[:8], np.uint64)[0]
    first = words.runs(words.joined, length)
    found = hashes(words.starts[first], words.ends[first + length - 1]) ^ own
    return first, (found >> np.uint64(64 - HASH_BITS)).view(np.int64)


def short_phrase_counter(max_words: int, buckets: int) -> Callable:
    """Hashes of word pairs and triples with their counts, packed by ranges of hashes; also the words of each language."""
    edges = np.arange(1, buckets) * ((1 << HASH_BITS) // buckets)

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.searchsorted(found, edges)
        values = [packed(h, n) for h, n in zip(np.split(found, cuts), np.split(counts, cuts), strict=True)]
        nothing = pa.nulls(buckets, pa.string()), pa.nulls(buckets, pa.int64())
        return pa.record_batch({"lang": nothing[0], "bucket": np.arange(buckets), "n": nothing[1], "value": pa.array(values, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for language, words in by_language(batches):
            hashes = RangeHashes(np.frombuffer(words.data, np.uint8))
            held += [phrase_hashes(language, words, hashes, length)[1] for length in range(2, min(max_words, 3) + 1)]
            if sum(map(len, held)) > HELD_HASHES:
                yield pack(held)
                held = []
            yield pa.record_batch({"lang": [language], "bucket": [0], "n": [len(words.starts)], "value": pa.nulls(1, pa.binary())})
        if held:
            yield pack(held)

    return count


def short_phrase_adder(min_count: int) -> Callable:
    """Adds up one range of hashes and keeps those that reach ``min_count``, or the words of one language."""

    def add(rows: pa.Table) -> pa.Table:
        language = rows["lang"][0].as_py()
        if language is not None:
            return pa.table({"lang": [language], "hash": [0], "n": [sum(rows["n"].to_pylist())]})
        hashes, counts = (np.concatenate(c) for c in zip(*(unpacked(v.as_py()) for v in rows["value"]), strict=True))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        heads = np.flatnonzero(np.diff(hashes, prepend=-1))
        totals = np.add.reduceat(counts, heads) if len(heads) else counts
        often = totals >= min_count
        return pa.table({"lang": pa.nulls(int(often.sum()), pa.string()), "hash": hashes[heads][often], "n": totals[often]})

    return add


def frequent_filter(found: DataFrame) -> np.ndarray:
    """A filter with a bit for each hash, of fixed size.  Two phrases can share a bit, which only lets more through."""
    bit = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    rows = found.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bytes_of = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in rows.collect():  # 4096 rows of 4 KB at most
        bytes_of[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, np.uint8)
    return bytes_of


class HeldCounts:
    """Rows held back to sum their ``n`` over equal other columns, as far as ``max_rows`` rows can be held."""

    def __init__(self, max_rows: int = 1 << 19):
        self.max_rows, self.held, self.rows = max_rows, [], 0

    def add(self, batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Takes a batch in; returns the rows for which there is no more room."""
        self.held.append(batch)
        self.rows += batch.num_rows
        if self.rows <= self.max_rows:
            return []
        self.held = self.summed()
        self.rows = sum(b.num_rows for b in self.held)
        if self.rows <= self.max_rows // 2:
            return []
        full, self.held, self.rows = self.held, [], 0
        return full

    def summed(self) -> list[pa.RecordBatch]:
        if not self.held:
            return []
        table = pa.Table.from_batches(self.held)
        keys = [c for c in table.column_names if c != "n"]
        sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def phrase_counter(frequent: np.ndarray, max_words: int) -> Callable:
    """Lists the phrases of up to ``max_words`` words in which all pairs and triples pass the filter, with their counts.

    The same phrases come up in every piece of text, so a task adds up theirs before it sends them.
    """

    def passing(language: str, words: Words, hashes: RangeHashes, length: int) -> np.ndarray:
        """Whether the phrase of ``length`` words from each word on passes."""
        first, found = phrase_hashes(language, words, hashes, length)
        bits = found & ((1 << FILTER_BITS) - 1)
        passed = np.zeros(max(len(words.starts) - length + 1, 0), bool)
        passed[first] = frequent[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
        return passed

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = HeldCounts()
        for language, words in by_language(batches):
            letters = np.frombuffer(words.data, np.uint8)
            hashes = RangeHashes(letters)
            pairs, triples = (passing(language, words, hashes, length) for length in (2, 3))
            for length in range(2, max_words + 1):
                first = words.runs(pairs, 2) if length == 2 else words.runs(triples, length - 1)
                starts, ends = words.starts[first], words.ends[first + length - 1]
                _, place, counts = np.unique(hashes(starts, ends), return_index=True, return_counts=True)
                starts, sizes = starts[place], ends[place] - starts[place]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                phrases = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters[ranges(starts, sizes)]))
                yield from held.add(pa.record_batch({"lang": pa.array([language] * len(sizes), pa.string()), "phrase": phrases, "n": counts}))
        yield from held.summed()

    return count


@dataclass
class Trie:
    """A double-array trie of phrases.  From state ``s`` the word ``w`` leads to ``base[s] + w`` if that is checked by ``s``."""

    words: list[bytes]  #: numbered from 1
    roots: dict[str, int]  #: the first state of each language
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray  #: states at which a phrase ends
    number: np.ndarray  #: and the phrase's number

    def count(self, language: str, words: Words, numbers: dict[bytes, int], totals: np.ndarray) -> None:
        """Adds how often each state is reached, for all positions of the text side by side."""
        if language not in self.roots:
            return
        ids = np.fromiter(map(numbers.get, words.data.split(), repeat(0)), np.int32, len(words.starts))
        at = np.flatnonzero(ids)
        state = np.full(len(at), self.roots[language], np.int32)
        while len(at):
            reached = self.base[state] + ids[at]
            known = (self.check[reached] == state) & (ids[at] > 0)
            at, state = at[known], reached[known]
            totals += np.bincount(state, minlength=len(totals))
            onward = at < len(ids) - 1
            onward[onward] = words.joined[at[onward]]
            at, state = at[onward] + 1, state[onward]


def fit_slots(children: list[np.ndarray], first: int, size: int) -> tuple[np.ndarray, int]:
    """For each list of word numbers an offset at which all its slots are free; also how many slots are needed.

    ``children`` come with the longest lists first.  Those of one word fill the gaps that the others leave.
    """
    taken = np.zeros(first + 2 * size + sum(map(len, children)), bool)
    taken[:first] = True
    offsets = np.zeros(len(children), np.int64)
    single = next((i for i, c in enumerate(children) if len(c) == 1), len(children))
    at = first
    for i, codes in enumerate(children[:single]):
        span = max(1, min(512, (1 << 20) // len(codes)))
        while True:
            while at + span + size >= len(taken):
                taken = np.append(taken, np.zeros(len(taken), bool))
            free = at + np.flatnonzero(~taken[at : at + span]) - codes[0]
            fits = np.flatnonzero(~taken[free[:, None] + codes].any(1))
            if len(fits):
                offsets[i] = free[fits[0]]
                taken[offsets[i] + codes] = True
                break
            at += span
    free = np.flatnonzero(~taken)[: len(children) - single]
    while len(free) < len(children) - single:
        taken = np.append(taken, np.zeros(len(taken), bool))
        free = np.flatnonzero(~taken)[: len(children) - single]
    offsets[single:] = free - [c[0] for c in children[single:]]
    taken[free] = True
    return offsets, int(np.flatnonzero(taken)[-1]) + size + 1 if taken.any() else first + size


def build_trie(rows: list[tuple[str, str, int]]) -> Trie:
    """A trie of phrases given as ``(lang, phrase, number)``."""
    split = [phrase.encode().split(b" ") for _, phrase, _ in rows]
    words = sorted({w for phrase in split for w in phrase})
    numbers = {w: i for i, w in enumerate(words, 1)}
    languages = sorted({lang for lang, _, _ in rows})
    roots = {lang: i for i, lang in enumerate(languages)}
    # Nodes level by level: a node is its parent and the word that leads to it.
    lengths = np.array([len(p) for p in split])
    node, nodes, size = np.array([roots[lang] for lang, _, _ in rows]), len(languages), len(words) + 1
    parents, codes = [np.full(nodes, -1)], [np.zeros(nodes, np.int64)]
    for level in range(int(lengths.max())):
        longer = np.flatnonzero(lengths > level)
        steps = node[longer] * size + [numbers[split[i][level]] for i in longer]
        found, own = np.unique(steps, return_inverse=True)
        node[longer] = nodes + own
        parents.append(found // size)
        codes.append(found % size)
        nodes += len(found)
    parent, code = np.concatenate(parents), np.concatenate(codes)

    below = np.arange(len(languages), nodes)  # in order of parents, as each level is
    having, starts, counts = np.unique(parent[below], return_index=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    children = [code[below[starts[i] : starts[i] + counts[i]]] for i in order]
    offsets, slots = fit_slots(children, max(len(languages), size), size)
    base_of = np.zeros(nodes, np.int64)
    base_of[having[order]] = offsets
    slot = np.arange(nodes)
    slot[below] = base_of[parent[below]] + code[below]
    base, check = np.zeros(slots, np.int32), np.full(slots, -1, np.int32)
    base[slot] = base_of
    check[slot[below]] = slot[parent[below]]
    return Trie(words, roots, base, check, slot[node].astype(np.int32), np.array([n for _, _, n in rows]))


def count_with(trie: Trie) -> Callable:
    """Adds up the trie's phrases over the texts of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, totals = {w: i for i, w in enumerate(trie.words, 1)}, np.zeros(len(trie.base), np.int64)
        for language, words in by_language(batches):
            trie.count(language, words, numbers, totals)
        found = totals[trie.accepting]
        yield pa.record_batch({"number": trie.number[found > 0], "n": found[found > 0]})

    return count


def count_phrases(docs: DataFrame, min_count: int, max_words: int, trie_phrases: int = 1 << 20, bucket_bytes: int = 16 << 20) -> tuple[DataFrame, DataFrame]:
    """All phrases of 2 to ``max_words`` words that occur ``min_count`` times, and their words, with exact counts.

    Returns ``(lang, phrase, a)`` and the number of words per language, ``(lang, n)``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short, candidates, counts = (scratch_path(spark, name) for name in ("short", "candidates", "phrases"))

    packs = texts.mapInArrow(short_phrase_counter(max_words, bucket_count(texts, bucket_bytes)), SHORT)
    packs.groupBy("lang", "bucket").applyInArrow(short_phrase_adder(min_count), COUNTED).write.parquet(short)
    found = spark.read.parquet(short)
    frequent = frequent_filter(found.where("lang is null"))

    # Each task sends the counts of all its candidates, so a task takes several of the partitions that are read.
    tasks = max(spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 8)
    seen = texts.coalesce(tasks).mapInArrow(phrase_counter(frequent, max_words), "lang string, phrase string, n long")
    phrases = seen.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("lang", "phrase")
    words = phrases.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    phrases.unionByName(words).withColumn("number", F.monotonically_increasing_id()).write.parquet(candidates)
    listed = spark.read.parquet(candidates)

    tries = -(-listed.count() // trie_phrases)
    for i in range(tries):
        rows = listed.where(F.pmod(F.xxhash64("number"), F.lit(tries)) == i).collect()  # about trie_phrases rows
        part = texts.coalesce(tasks).mapInArrow(count_with(build_trie(rows)), "number long, n long")
        part.groupBy("number").agg(F.sum("n").alias("a")).write.mode("append").parquet(counts)
    numbered = spark.read.schema("number long, a long").parquet(counts) if tries else spark.createDataFrame([], "number long, a long")
    exact = listed.join(numbered, "number").select("lang", "phrase", "a").where(F.col("a") >= min_count)
    return exact, found.where("lang is not null").select("lang", "n")


def find_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, absorbed_percent: int = 100, **options: int
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance would have it.

    A phrase of ``a`` occurrences is cut in two wherever it can be; with ``l`` and ``r`` occurrences of the parts among
    ``n`` words the cut scores ``floor(1000 * a * n / (l * r))``, and the lowest-scoring cut counts, the first of
    several.  A phrase goes if one longer phrase around it has at least ``absorbed_percent`` of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Null texts are empty, a null language is ``und``, and repeated
    rows count each.  Other columns are not read.
    """
    found, totals = count_phrases(docs, min_count, max_words, **options)
    words = F.split("phrase", " ")
    phrases = found.withColumn("words", words).where(F.size("words") > 1)

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")
    )
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(totals, "lang")
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What a longer phrase absorbs, every phrase between the two absorbs as well: one word more is enough to look at.
    shorter = F.array(part(F.lit(1), F.size("words") - 1), part(F.lit(2), F.size("words") - 1))
    around = phrases.where(F.size("words") > 2).select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    # The best of each part of a language first, so that no task ranks all its phrases.
    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    leading = kept.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
