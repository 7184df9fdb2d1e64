"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints that differ in at most ``max_bits`` bits agree in full on at least two of ``max_bits + 2`` blocks of
bits.  So each distinct fingerprint goes to one group for every two blocks, and linked fingerprints meet in one of
them.  In a group, fingerprints are sorted by their rank in the Gray sequence, where neighbours share many bits.
Each node of the index above them states the bits that all below it share, less those its parent has stated, and a
search adds up the differences on the way down and leaves a node out once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.llm.components import components
from railbird.llm.tables import document_chunks, texts
from railbird.session import checkpoint_root

BITS = 64
SEED = 42
FANOUT = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit the majority of the XXH64 hashes of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends + 1 - sizes)[: max(1, len(words) - shingle + 1)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(data[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        block = np.array(hashes[at : at + 65536], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` with the 64 bits as a signed long, over whole texts; nothing is shuffled."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, parts in document_chunks(batches, 8 << 20):
            values = np.array([fingerprint(p, shingle) for p in parts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values)], ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(each, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each number in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The hierarchical index of one group.  ``levels`` run from the root's children down to the fingerprints."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values), kind="stable")]
        ones, zeros = self.values, ~self.values
        shared = [(ones, zeros)]  # for each node: bits that are 1 in all below it, and bits that are 0
        while len(ones) > FANOUT:
            heads = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, heads), np.bitwise_and.reduceat(zeros, heads)
            shared.append((ones, zeros))
        self.levels, stated = [], None
        for ones, zeros in reversed(shared):
            mask = ones | zeros
            own = mask if stated is None else mask & ~np.repeat(stated, FANOUT)[: len(mask)]
            self.levels.append((ones, own))
            stated = mask

    def near(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, place in ``values``) that differ in at most ``max_bits`` bits."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(query), np.int64)
        for depth, (ones, own) in enumerate(self.levels):
            if depth:
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(ones)
                query, node, apart = query[real], node[real], apart[real]
            apart = apart + np.bitwise_count((queries[query] ^ ones[node]) & own[node])
            close = apart <= max_bits
            query, node, apart = query[close], node[close], apart[close]
        return query, node


def spanning_links(values: np.ndarray, max_bits: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of the group are connected, fewer than there are fingerprints."""
    index = GrayIndex(values)
    values, root = index.values, np.arange(len(values))
    left, right = [], []
    for at in range(0, len(values), block):
        query, node = index.near(values[at : at + block], max_bits)
        query = query + at
        while len(query):  # join each tree to one other tree, until the block's pairs lie within trees
            a, b = root[query], root[node]
            apart = a != b
            query, node = query[apart], node[apart]
            if not len(query):
                break
            high, low = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            _, first = np.unique(high, return_index=True)
            left.append(query[first])
            right.append(node[first])
            parent = np.arange(len(values))
            parent[high[first]] = low[first]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            root = parent[root]
    none = np.empty(0, np.int64)
    return values[np.concatenate([none, *left])], values[np.concatenate([none, *right])]


def block_masks(max_bits: int) -> list[int]:
    """A mask for every two of ``max_bits + 2`` blocks that the 64 bits are divided into."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def link_fingerprints(distinct: DataFrame, max_bits: int, group_limit: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` between fingerprints that differ in at most ``max_bits`` bits, enough to connect them all.

    A group of more than ``group_limit`` fingerprints is dealt into parts, and each two parts meet in a task of their
    own, so that no task holds more than two parts.
    """
    signed = [m - (1 << BITS) if m >> 63 else m for m in block_masks(max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
    rows = distinct.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.table", "k.key")
    large = rows.groupBy("table", "key").count().where(F.col("count") > group_limit)
    large = large.select("table", "key", F.ceil(F.col("count") / group_limit).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    cells = (
        rows.join(large, ["table", "key"], "left")
        .select("fingerprint", "table", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("fingerprint", "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    cell = ["table", "key", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            """The links of whole groups that lie one after another."""
            new = np.append(True, (keys[1:] != keys[:-1]).any(1))
            heads = np.append(np.flatnonzero(new), len(keys))
            pairs = [spanning_links(values[a:b], max_bits) for a, b in zip(heads[:-1], heads[1:], strict=True) if b - a > 1]
            if pairs:
                ends = [np.concatenate(p).view(np.int64) for p in zip(*pairs, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

        held_keys, held = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            values = np.concatenate([held, batch.column(0).to_numpy().view(np.uint64)])
            keys = np.concatenate([held_keys, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns[1:]], 1)])
            if not len(keys):
                continue
            same = (keys == keys[-1]).all(1)
            cut = len(keys) - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield from linked(keys[:cut], values[:cut])
            held_keys, held = keys[cut:], values[cut:]
        if len(held):
            yield from linked(held_keys, held)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest ``doc_id`` that a document is linked to, over any steps.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.  Only distinct fingerprints are
    compared, so groups of copies cost nothing, and no pairs of documents are made.

    Texts without words, null ones included, have fingerprint 0 and link like any other.  A row without ``doc_id``
    belongs to its fingerprint's component (null if only such rows have it).  Repeated rows are returned each; other
    columns of ``docs`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle).checkpoint()
    nodes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    links = link_fingerprints(nodes, max_bits)
    for end in ("a", "b"):
        links = links.join(nodes.withColumnRenamed("fingerprint", end), end).drop(end).withColumnRenamed("node", f"{end}_doc")
    labels = components(links.select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b")))
    by_fingerprint = nodes.join(labels, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(by_fingerprint, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
