"""Parquet tables, always read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbird.schemas import ACTIONS, TABLES
from railbird.session import scratch_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``, one of the stored input tables."""
    return spark.read.schema(TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved action table with its declared schema."""
    return spark.read.schema(ACTIONS).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any previous output."""
    df.write.mode("overwrite").parquet(path)


def save_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, for jobs that use its rows more than once."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


#: Session setting: deal the rows of input tables over so many partitions before they are parsed.
SCAN_PARTITIONS_CONF = "railbird.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over the number of partitions that ``railbird.scanPartitions`` names; as scanned if it is unset.

    Worth setting for a table stored as a few large row groups, which Spark reads with as few tasks.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
