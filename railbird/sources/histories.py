"""History files too large for one row: read in parts, with the hands numbered as if each file were read whole.

Spark deals a large text file over many tasks, which see its lines.  Each task joins the lines of its part to hands.  A
hand's number in the file is the number of separators before it, so the parts' own counts are added up, one row per
part.  Hands that lie across two or more parts are put together at the end; nothing else is shuffled by file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbird.functions import patterns as P
from railbird.functions.columns import strip_white
from railbird.session import scratch_path

SEPARATOR = 3  #: line feeds in a row that separate hands
PART = ["path", "start"]
BLOCKS = "path string, start long, place long, last boolean, hands_before long, lead long, trail long, text string"


def _blocks_of(lines: Iterator[str]) -> Iterator[dict]:
    """What stands between separators, from the lines of one part of a file.

    ``lead`` and ``trail`` are the empty lines around the part's text, of which only the whole file tells whether they
    separate hands.  A part of empty lines alone has no text.
    """
    held: list[str] = []
    empty = lead = place = hands_before = 0
    for line in lines:
        if not line:
            empty += 1
            continue
        if not held:
            lead = empty
        elif empty + 1 >= SEPARATOR:
            yield {"place": place, "last": False, "hands_before": hands_before, "lead": lead, "trail": 0, "text": "".join(held)}
            held, lead, place, hands_before = [], 0, place + 1, hands_before + (empty + 1) // SEPARATOR
        else:
            held.append("\n" * (empty + 1))
        held.append(line)
        empty = 0
    text = "".join(held) if held else None
    yield {"place": place, "last": True, "hands_before": hands_before, "lead": lead if held else empty, "trail": empty if held else 0, "text": text}


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    held: list[dict] = []
    size = 0
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[t]) for n, t in (c.split(" ") for c in BLOCKS.split(", "))])
    for (path, start), lines in groupby(rows, key=lambda row: row[:2]):
        # A lone carriage return ends a line too.
        single = (part for _, _, line in lines for part in line.removesuffix("\r").split("\r"))
        for block in _blocks_of(single):
            held.append({"path": path, "start": start, **block})
            size += len(block["text"] or "")
            if size > 8 << 20:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _numbered_parts(blocks: DataFrame) -> DataFrame:
    """For each part of a file: the hands before it, and the line feeds that tie its text to the one before."""
    filled = F.trim(F.col("text"), F.lit(P.WHITE_SPACE)) != ""
    parts = blocks.groupBy(*PART).agg(
        F.max("hands_before").alias("inside"),
        F.max(F.when(F.col("place") == 0, F.col("lead"))).alias("lead"),
        F.max("trail").alias("trail"),
        F.max(F.col("text").isNotNull()).alias("has_text"),
        F.min(F.when(filled, F.col("hands_before"))).alias("first_filled"),
    )
    in_file = Window.partitionBy("path").orderBy("start")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    texts_before = F.coalesce(F.sum(F.col("has_text").cast("int")).over(earlier), F.lit(0))
    parts = parts.withColumn("texts_before", texts_before).withColumn(
        "feeds", 1 + F.coalesce(F.last(F.when(F.col("has_text"), F.col("trail")), ignorenulls=True).over(earlier), F.lit(0))
    )
    feeds = F.col("feeds") + F.sum("lead").over(Window.partitionBy("path", "texts_before"))
    parts = parts.where("has_text").withColumn("feeds", F.when(F.col("texts_before") > 0, feeds).otherwise(0))
    before = F.sum(F.floor(F.col("feeds") / SEPARATOR)).over(in_file) + F.coalesce(F.sum("inside").over(earlier), F.lit(0))
    parts = parts.withColumn("before", before)
    # White space at the start of the file is not a hand.
    first = F.min(F.col("before") + F.col("first_filled")).over(Window.partitionBy("path"))
    glue = F.when((F.col("texts_before") > 0) & (F.col("feeds") < SEPARATOR), F.repeat(F.lit("\n"), F.col("feeds").cast("int")))
    return parts.select(*PART, (F.col("before") - first).alias("before"), F.coalesce(glue, F.lit("")).alias("glue"))


def read_large_histories(spark: SparkSession, directory: str) -> DataFrame:
    """The hands ``(path, hand_idx, hand_text)`` of all text files under ``directory``, however large a file is.

    Equal to splitting each file read whole, but for a byte-order mark at its start, which is left out.  Files are cut
    into parts of ``spark.sql.files.maxPartitionBytes``; a single hand must fit in memory, a file need not.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(directory)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^file:/+", "file:/")
    saved = scratch_path(spark, "blocks")
    lines.select(path.alias("path"), F.col("_metadata.file_block_start").alias("start"), "value").mapInArrow(_join_lines, BLOCKS).write.parquet(saved)
    blocks = spark.read.schema(BLOCKS).parquet(saved)

    found = blocks.where("text is not null").join(_numbered_parts(blocks), PART).select(
        "path", "start", (F.col("before") + F.col("hands_before")).alias("hand_idx"),
        F.when(F.col("place") == 0, F.concat("glue", "text")).otherwise(F.col("text")).alias("text"),
        ((F.col("place") == 0) | F.col("last")).alias("at_edge"),
    )
    across = found.where("at_edge").groupBy("path", "hand_idx").agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts"))
    whole = found.where("not at_edge").select("path", "hand_idx", "text").unionByName(
        across.select("path", "hand_idx", F.array_join("parts.text", "").alias("text"))
    )
    return whole.select("path", "hand_idx", strip_white(F.col("text")).alias("hand_text")).where("hand_text <> ''")
