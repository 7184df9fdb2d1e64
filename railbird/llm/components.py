"""Connected components of a graph given by its links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.session import checkpoint_root


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (``a``, ``b``: long); a component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then every node and its smaller neighbours
    to the smallest of them, until nothing changes: about as many rounds as the logarithm of the longest path.
    Smallest neighbours are found by partial aggregation and joined back, so a node with very many links is spread
    over tasks.  Each round is saved to the shared checkpoint folder.  Links with a null end are passed over.
    """
    checkpoint_root(links.sparkSession)
    wider = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    current = wider.distinct().checkpoint()
    before = None
    while (now := _signature(current)) != before:
        before = now
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.a", "l.b")
        )
        current = small.where("a <> b").distinct().checkpoint()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
