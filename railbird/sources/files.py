"""Raw file directories: hand-history text files and screenshot images.

The readers return the same columns as the stored tables, so every job works on either.  Paths are those of the file
system, with spaces, ``$`` and quotes unchanged.  Spark's file sources cannot open names containing ':' (Hadoop paths
treat it as a scheme separator); :mod:`railbird.sources.captures` reads such files.  Files that do not fit in one row
are read by :mod:`railbird.sources.histories`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def _binary_files(spark: SparkSession, directory: str, recursive: bool = True, glob: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(directory)


def read_history_dir(spark: SparkSession, directory: str, recursive: bool = True) -> DataFrame:
    """Every file under ``directory`` as one row ``(path, text, length, modification_time)``.

    Files are read whole (a hand never straddles a split) as UTF-8; line ends are normalised by the parser.  A file is
    opened only if its text is asked for and filters on its length and modification time let it pass.
    """
    return _binary_files(spark, directory, recursive).select(
        "path",
        F.col("content").cast("string").alias("text"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    )


def list_files(spark: SparkSession, directory: str, glob: str | None = None) -> DataFrame:
    """The listing ``(path, length, modification_time)`` without reading contents."""
    return _binary_files(spark, directory, glob=glob).select(
        "path", "length", F.col("modificationTime").alias("modification_time")
    )


def read_image_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Image files under ``directory`` as ``(path, content)``; filtering is left to the caller."""
    return _binary_files(spark, directory).select("path", "content")
