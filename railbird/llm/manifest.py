"""A tamper-evident manifest of a table: hash trees whose root changes with any value of any row.

Each row is a leaf.  The leaves of a language form a tree in order of their ids, and the roots of the languages form
another one on top.  A node is the SHA-256 of its children's hex digests.  A row can be checked with the digests
beside its way to the root, without any other row.

Trees are cut into blocks of a fixed number of leaves.  Every block is folded in one task, the roots of blocks are the
leaves of the next layer, and the way from a block to the root comes back down.  While a parent takes in its children,
it keeps a copy of the hash state before each of them.  Checking a leaf resumes that copy, so only the leaf's own
digest and what stands to the right of it are hashed again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.session import scratch_path

PATH = "array<struct<slot int, siblings array<string>>>"
BLOCK = ["tree", "block"]


def leaf(columns: list[Column]) -> Column:
    """The digest of a row: of each value its length in UTF-8 bytes, a colon and the value; a dash for null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


class Parents:
    """The parents of one level of nodes, with the hash state that each had before each of its children."""

    def __init__(self, nodes: list[bytes], fanout: int):
        self.nodes, self.fanout = nodes, fanout
        self.before, self.digests = [], []
        for first in range(0, len(nodes), fanout):
            state = sha256()
            for node in nodes[first : first + fanout]:
                self.before.append(state.copy())
                state.update(node)
            self.digests.append(state.hexdigest().encode())

    def with_child(self, place: int, node: bytes) -> bytes:
        """The parent's digest if the child at ``place`` were ``node``."""
        state = self.before[place].copy()
        state.update(node)
        for right in self.nodes[place + 1 : place - place % self.fanout + self.fanout]:
            state.update(right)
        return state.hexdigest().encode()

    def step(self, place: int) -> tuple[int, list[bytes]]:
        """Which child ``place`` is, and its siblings from left to right."""
        slot = place % self.fanout
        first = place - slot
        return slot, self.nodes[first:place] + self.nodes[place + 1 : first + self.fanout]


def levels(nodes: list[bytes], fanout: int, depth: int, whole: bool) -> tuple[list[Parents], bytes]:
    """The levels over a block and its top: ``depth`` of them, or up to a single node if the block is a whole tree."""
    found: list[Parents] = []
    while len(nodes) > 1 if whole else len(found) < depth:
        found.append(Parents(nodes, fanout))
        nodes = found[-1].digests
    return found, nodes[0]


def in_order(block: pa.Table) -> tuple[pa.Table, list[bytes], bool]:
    """A block's rows by position, their digests, and whether they are the whole tree."""
    block = block.sort_by("position")
    return block, block["digest"].cast(pa.binary()).to_pylist(), block["whole"][0].as_py()


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds ``position`` of each row in its ``tree`` (by ``order``, from 0) and the ``total`` of rows in that tree.

    Rows are dealt by ranges, so a tree that holds most rows is spread over many tasks; only the number of rows per
    tree and range goes into a window.
    """
    saved = scratch_path(nodes.sparkSession, "ordered")
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged.withColumn("row", F.monotonically_increasing_id()).write.parquet(saved)
    rows = nodes.sparkSession.read.parquet(saved).withColumn("range", F.shiftright("row", 33))
    in_tree = Window.partitionBy("tree")
    earlier = in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes = sizes.select(
        "tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(in_tree).alias("total")
    )
    return rows.join(sizes, ["tree", "range"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def in_blocks(nodes: DataFrame, width: int) -> DataFrame:
    return nodes.withColumns({"block": F.floor(F.col("position") / width), "whole": F.col("total") <= width})


def block_tops(nodes: DataFrame, fanout: int, depth: int) -> DataFrame:
    """The nodes that stand over the blocks of ``nodes``, as the nodes of the next layer.  They are saved."""

    def top(block: pa.Table) -> pa.Table:
        block, digests, whole = in_order(block)
        root = levels(digests, fanout, depth, whole)[1].decode()
        return pa.table({"tree": block["tree"][:1], "position": block["block"][:1], "total": block["total"][:1], "digest": [root]})

    width, saved = fanout**depth, scratch_path(nodes.sparkSession, "tops")
    tops = in_blocks(nodes, width).groupBy(*BLOCK).applyInArrow(top, "tree string, position long, total long, digest string")
    tops.withColumn("total", F.ceil(F.col("total") / width)).write.parquet(saved)
    return nodes.sparkSession.read.parquet(saved)


def ways_up(nodes: DataFrame, fanout: int, depth: int) -> DataFrame:
    """For each of the ``nodes`` (``tree, position, total, digest``) its ``path`` to the tree's ``root``.

    The way of a block's top is found first, in the next layer.  A layer has ``fanout ** depth`` times fewer nodes than
    the one below, so two or three are enough.
    """
    alone = nodes.where("total = 1").select("tree", "position", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    rest = nodes.where("total > 1")
    if rest.isEmpty():
        return alone

    def paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block, digests, whole = in_order(block)
        found, _ = levels(digests, fanout, depth, whole)
        upper, rows = above["path"][0].as_py(), []
        for place in range(len(digests)):
            steps = [parents.step(place // fanout**i) for i, parents in enumerate(found)]
            rows.append([{"slot": slot, "siblings": [s.decode() for s in siblings]} for slot, siblings in steps] + upper)
        roots = pa.array([above["root"][0].as_py()] * len(rows), pa.string())
        return pa.table({"tree": block["tree"], "position": block["position"], "path": pa.array(rows, above.schema.field("path").type), "root": roots})

    above = ways_up(block_tops(rest, fanout, depth), fanout, depth).withColumnRenamed("position", "block")
    blocks = in_blocks(rest, fanout**depth).groupBy(*BLOCK)
    return alone.unionByName(blocks.cogroup(above.groupBy(*BLOCK)).applyInArrow(paths, f"tree string, position long, path {PATH}, root string"))


def prover(fanout: int, depth: int):
    """Checks the leaves of a block against the root, given the way from the block to it."""

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block, digests, whole = in_order(block)
        found, _ = levels(digests, fanout, depth, whole)
        root, subroot = above["root"][0].as_py(), above["subroot"][0].as_py()
        # Over the block, each parent has taken in what stands to the left of the way once for all leaves.
        upper = []
        for step in above["path"][0].as_py():
            siblings = [s.encode() for s in step["siblings"]]
            upper.append((sha256(b"".join(siblings[: step["slot"]])), b"".join(siblings[step["slot"] :])))
        upper_proof = [s for step in above["path"][0].as_py() for s in step["siblings"]]
        proofs, folded = [], []
        for place, node in enumerate(block["found"].cast(pa.binary()).to_pylist()):
            proof = []
            for parents in found:
                node = parents.with_child(place, node)
                proof += parents.step(place)[1]
                place //= fanout
            for before, right in upper:
                state = before.copy()
                state.update(node + right)
                node = state.hexdigest().encode()
            proofs.append([s.decode() for s in proof] + upper_proof)
            folded.append(node.decode())
        n = len(folded)
        return pa.table({
            "doc_id": block["doc_id"], "leaf": block["digest"], "subroot": pa.array([subroot] * n, pa.string()), "root": pa.array([root] * n, pa.string()),
            "proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": pa.array(folded, pa.string()),
        })

    return prove


def check_rows(rows: DataFrame, fanout: int = 2, depth: int = 12) -> DataFrame:
    """The hash tree over ``rows`` (``doc_id, lang, digest, found``), and whether each row is still what it was.

    ``digest`` is the row's leaf when the tree was built, ``found`` the one of the row to check.  Returns per row
    ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root``, ``proof`` (the siblings on the way to the root, level
    by level, from left to right), ``folded_root`` (where ``found`` leads with that proof) and ``verified``, which says
    whether that is the root.

    Languages are in bytewise order with null first, their rows in order of ``doc_id`` with null first, then of their
    digests, so repeated rows have a fixed place too.  A tree of one row is that row.  No rows give no rows.
    """
    spark = rows.sparkSession
    leaves, ways, languages = (scratch_path(spark, name) for name in ("leaves", "ways", "languages"))
    # One text key per language: that of null is empty and comes first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    numbered(rows.select(tree, F.col("doc_id").cast("long").alias("doc_id"), "digest", "found"), "doc_id", "digest").write.parquet(leaves)
    nodes = spark.read.parquet(leaves)
    ways_up(block_tops(nodes, fanout, depth), fanout, depth).write.parquet(ways)
    lower = spark.read.parquet(ways)

    subroots = lower.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("own"), F.col("root").alias("digest"))
    numbered(subroots, "own").write.parquet(languages)
    tops = spark.read.parquet(languages)
    top_ways = ways_up(tops.drop("own"), fanout, depth).select("position", F.col("path").alias("top_path"), F.col("root").alias("top_root"))
    top_ways = tops.select(F.col("own").alias("tree"), "position").join(top_ways, "position").drop("position")
    above = lower.join(top_ways, "tree").select(
        "tree", F.col("position").alias("block"), F.concat("path", "top_path").alias("path"), F.col("root").alias("subroot"), F.col("top_root").alias("root")
    )
    blocks = in_blocks(nodes, fanout**depth).groupBy(*BLOCK).cogroup(above.groupBy(*BLOCK))
    found = blocks.applyInArrow(
        prover(fanout, depth), "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
