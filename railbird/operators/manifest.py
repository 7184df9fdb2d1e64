"""Comparing a directory listing with the manifest saved by the last ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_manifest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify every path of either side as new, gone, changed or same.

    One full outer join on the exact path; length and modification time are
    the current values (NULL for gone files).
    """
    cur = listing.select("path", "length", "modification_time", F.lit(True).alias("_cur"))
    old = manifest.select(
        "path",
        F.col("length").alias("_old_length"),
        F.col("modification_time").alias("_old_time"),
        F.lit(True).alias("_old"),
    )
    j = cur.join(old, "path", "full_outer")
    status = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_cur").isNull(), F.lit("gone"))
        .when(
            ~F.col("length").eqNullSafe(F.col("_old_length")) | ~F.col("modification_time").eqNullSafe(F.col("_old_time")),
            F.lit("changed"),
        )
        .otherwise(F.lit("same"))
    )
    return j.select("path", status.alias("status"), "length", "modification_time")
