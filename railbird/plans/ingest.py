"""Ingest jobs: history files to the action table, rebuilt or updated incrementally.

The action table is written as Parquet; hands whose header does not parse are
written to a quarantine table beside it instead of failing the run.  One pass
over the texts writes both.  The
manifest (the file listing the table was built from) is always written after
the table, so a run that fails midway is redone on the next attempt.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import hands as H
from railbird.operators.manifest import diff_manifest
from railbird.schemas import ACTIONS, HAND_REJECTS, LISTING
from railbird.session import path_exists, scratch_path
from railbird.sources.tables import write_table

DIFFERENCES = "path string, length long, modification_time timestamp, status string"


@dataclass(frozen=True)
class TablePaths:
    """Where an ingest keeps its outputs: the action table and the rejected hands side by side, and the manifest."""

    hands: str
    manifest: str

    @classmethod
    def under(cls, root: str) -> TablePaths:
        root = root.rstrip("/")
        return cls(f"{root}/hands", f"{root}/manifest")

    @property
    def actions(self) -> str:
        return f"{self.hands}/outcome={H.ACCEPTED}"

    @property
    def rejects(self) -> str:
        return f"{self.hands}/outcome={H.REJECTED}"


def listing_of(files: DataFrame) -> DataFrame:
    return files.select("path", "length", "modification_time")


OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to so many folders side by side, instead of sorting all its rows by folder first."""
    before = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, str(folders))
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, before)


def write_hands(rows: DataFrame, paths: TablePaths, batch_id: int | None = None) -> None:
    """Write rows like those of ``actions_and_rejects`` to both tables in one pass, replacing what is there.

    With a ``batch_id`` only that batch is replaced, a folder in each table.  A table without rows is left empty, not
    missing.  Rows are written as they are parsed, so a task holds no more of them for longer texts.
    """
    with open_writers(rows.sparkSession, 2):
        if batch_id is None:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(paths.hands)
        else:
            writer = rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("outcome", "batch").parquet(paths.hands)
    for table, schema in ((paths.actions, ACTIONS), (paths.rejects, HAND_REJECTS)):
        path = table if batch_id is None else f"{table}/batch={batch_id}"
        if not path_exists(rows.sparkSession, path):
            write_table(rows.sparkSession.createDataFrame([], schema), path)


def ingest_histories(files: DataFrame, paths: TablePaths) -> None:
    """Parse every file once and write the action table and the quarantine table.

    The parse is map-only; the write keeps the rows of a file together in the
    task that parsed it.
    """
    write_hands(H.actions_and_rejects(files), paths)


def refresh_action_table(spark: SparkSession, files: DataFrame, paths: TablePaths) -> bool:
    """Rebuild the action table when the file set changed or no table exists.

    ``files`` is the current directory: ``path, text, length,
    modification_time``.  Files are compared with the saved manifest by path,
    length and modification time; their texts are read only to rebuild.
    Returns True when it rebuilt.
    """
    listing = listing_of(files)
    if path_exists(spark, paths.manifest):
        manifest = spark.read.schema(LISTING).parquet(paths.manifest)
    else:
        manifest = spark.createDataFrame([], LISTING)
    changed = not diff_manifest(listing, manifest).where(F.col("status") != "same").isEmpty()
    if not changed and path_exists(spark, f"{paths.hands}/_SUCCESS"):
        return False
    ingest_histories(files, paths)
    write_table(listing, paths.manifest)
    return True


def modified_within(files: DataFrame, paths: DataFrame, max_spans: int = 100) -> DataFrame:
    """``files`` narrowed to the modification times around those in ``paths``, a condition that scans can check unread.

    Each day has a span of its own, and days are joined across the smallest gaps while there are over ``max_spans``.
    """
    micros = F.unix_micros("modification_time")
    days = paths.groupBy(F.floor(micros / 86_400_000_000)).agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    days = sorted((row["first"], row["last"]) for row in days.collect() if row["first"] is not None)
    gaps = sorted(range(1, len(days)), key=lambda i: days[i - 1][1] - days[i][0])[: max_spans - 1]
    cuts = [0, *sorted(gaps), len(days)]
    time = lambda at: F.timestamp_micros(F.lit(at).cast("long"))
    within = F.lit(False)
    for start, end in zip(cuts, cuts[1:], strict=False):
        if start < end:
            within = within | F.col("modification_time").between(time(days[start][0]), time(days[end - 1][1]))
    return files.where(within)


def upsert_changed_files(spark: SparkSession, files: DataFrame, current: TablePaths, updated: TablePaths) -> dict:
    """Write an updated action table that re-parses only new and changed files.

    Rows of unchanged files are copied from ``current`` untouched, rows of gone
    and changed files are dropped, and new and changed files are parsed.  The
    result goes to ``updated`` (a new version; the current one stays readable
    while the job runs), the quarantine table likewise, then the new manifest.
    Returns the number of paths per status.

    Texts are read only of files modified within the span of the new and
    changed ones (``modification_time`` must not be null).  The differing paths
    are saved first, so Spark knows their size: while they are few they are
    broadcast, and neither texts nor table rows are shuffled.
    """
    listing = listing_of(files)
    manifest = spark.read.schema(LISTING).parquet(current.manifest)
    differences = scratch_path(spark, "differences")
    diff_manifest(listing, manifest).write.partitionBy("status").parquet(differences)
    diff = spark.read.schema(DIFFERENCES).parquet(differences)
    counts = {r["status"]: r["n"] for r in diff.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    replaced = diff.where(F.col("status").isin("changed", "gone")).select("path")
    redo = diff.where(F.col("status").isin("new", "changed"))

    fresh_files = modified_within(files, redo).join(redo.select("path"), "path", "left_semi")
    rows = H.actions_and_rejects(fresh_files)
    for outcome, path, schema in ((H.ACCEPTED, current.actions, ACTIONS), (H.REJECTED, current.rejects, HAND_REJECTS)):
        kept = spark.read.schema(schema).parquet(path).join(replaced, "path", "left_anti")
        rows = rows.unionByName(kept.withColumn("outcome", F.lit(outcome)), allowMissingColumns=True)
    write_hands(rows, updated)
    write_table(listing, updated.manifest)
    return counts


def ingest_to_scratch(spark: SparkSession, files: DataFrame, name: str = "ingest") -> TablePaths:
    """Run the ingest into a fresh folder under the shared checkpoint folder."""
    paths = TablePaths.under(scratch_path(spark, name))
    ingest_histories(files, paths)
    return paths
