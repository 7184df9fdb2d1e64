"""Partitioning by key that keeps up with the size of the input."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

PARTITION_BYTES = 4 << 20  #: of stored, compressed input, of which a task holds about 50 times as much
UNKNOWN_BYTES = 1 << 50  #: Spark gives rows of unknown size an estimate far above this


def partition_by(df: DataFrame, *keys: str, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """``df`` hash-partitioned by ``keys``, with more partitions for more input.

    Adaptive execution joins the partitions of a shuffle until there are about as many as cores, so what one task sorts
    and aggregates would grow with the input.  Inputs that give each core less than ``partition_bytes``, and those of
    unknown size, are left to it.
    """
    spark = df.sparkSession
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()  # estimates of joins multiply, those of inputs are file sizes
    size = sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))
    partitions = ceil(size / partition_bytes)
    if size > UNKNOWN_BYTES or partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
