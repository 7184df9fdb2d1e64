"""An action table that is updated in place: only the parts that hold new, changed or vanished files are rewritten.

The action table and the quarantine table are stored in buckets, each of which holds all rows of its files.  A file's
bucket is the start of the hash of its path, so the table's size decides how many digits are worth using.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railbird.operators import hands as H
from railbird.operators.manifest import diff_manifest
from railbird.plans.ingest import DIFFERENCES, TablePaths, listing_of, modified_within, open_writers
from railbird.schemas import ACTIONS, HAND_REJECTS, LISTING
from railbird.session import path_exists, scratch_path
from railbird.sources.tables import write_table


def _bucket(digits: int):
    return F.substring(F.md5(F.col("path").cast("binary")), 1, digits).alias("bucket")


def read_buckets(spark: SparkSession, path: str, schema: T.StructType = ACTIONS, buckets: list[str] | None = None) -> DataFrame:
    """The rows of a table in buckets, or of some of its ``buckets`` only."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.StringType())])).parquet(path)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return rows.where("path is not null").select(*schema.fieldNames())


def _replace_buckets(rows: DataFrame, path: str, buckets: list[str], digits: int) -> None:
    """Write ``rows`` in place of all earlier rows of ``buckets``.

    Spark replaces the buckets that it writes to.  A row without a path goes to each, so that one whose files have all
    vanished is replaced too.  Large buckets are spread over several tasks and files.  A task gets few buckets and writes
    them side by side, so it need not sort its rows.
    """
    marks = rows.sparkSession.createDataFrame([(b,) for b in buckets], "bucket string")
    marked = rows.withColumn("bucket", _bucket(digits)).unionByName(marks, allowMissingColumns=True)
    writer = marked.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with open_writers(rows.sparkSession, 4):
        writer.partitionBy("bucket").parquet(path)


def update_buckets(spark: SparkSession, files: DataFrame, paths: TablePaths, digits: int = 2) -> dict[str, int]:
    """Bring the tables at ``paths`` up to date with ``files``; returns the number of paths per status.

    ``files`` is the current folder (``path, text, length, modification_time``).  Without a saved manifest all files are
    new.  Buckets without new, changed or gone files are neither read nor written.  The manifest is saved last: a run
    that was cut short is repeated, and replaces the same buckets with the same rows.  ``digits`` must stay the same
    over the life of a table.
    """
    listing = listing_of(files)
    known = spark.read.schema(LISTING).parquet(paths.manifest) if path_exists(spark, paths.manifest) else spark.createDataFrame([], LISTING)
    saved = scratch_path(spark, "differences")
    diff_manifest(listing, known).write.partitionBy("status").parquet(saved)
    diff = spark.read.schema(DIFFERENCES).parquet(saved)
    counts = {r["status"]: r["n"] for r in diff.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    differing = diff.where("status <> 'same'")
    buckets = sorted(r["bucket"] for r in differing.select(_bucket(digits)).distinct().collect())  # 16 ** digits at most
    if not buckets:
        return counts

    redo = diff.where(F.col("status").isin("new", "changed"))
    fresh = modified_within(files, redo).join(redo.select("path"), "path", "left_semi")
    for path, schema, parse in ((paths.actions, ACTIONS, H.action_table), (paths.rejects, HAND_REJECTS, H.hand_rejects)):
        rows = parse(fresh).select(*schema.fieldNames())
        if path_exists(spark, path):
            kept = read_buckets(spark, path, schema, buckets).join(differing.select("path"), "path", "left_anti")
            rows = kept.unionByName(rows)
        _replace_buckets(rows, path, buckets, digits)
    # The manifest is read while it is compared, so its successor is saved elsewhere first.
    following = scratch_path(spark, "manifest")
    write_table(listing, following)
    write_table(spark.read.schema(LISTING).parquet(following), paths.manifest)
    return counts
