"""Quality rules for documents: counts of words, symbols and repeats, and lines that recur across a host's documents.

A line that many documents of one host share is page furniture.  It is removed, and a document that loses most of
its words with it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.session import scratch_path

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """The words of a text; an empty array where it has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def repeated_window_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur at least twice in the text.

    The windows are sorted by hash, so that equal ones are neighbours; their places, sorted again, are summed up with
    overlaps counted once.
    """
    last = F.size(words) - 2
    places = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    ordered = F.sort_array(F.transform(places, window))

    def repeats(windows: Column) -> Column:
        twin = lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])
        return F.sort_array(F.transform(F.filter(windows, twin), lambda w: w["at"]))

    def covered(found: Column) -> Column:
        return F.aggregate(
            found,
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(3))).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    return covered(let(ordered, repeats))


def let(value: Column, use: object) -> Column:
    """``use(value)`` with ``value`` computed once per row although it is used several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document its host, its base counts, and the hash and number of words of each distinct line."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        text.alias("text"),
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    normal = lambda line: F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACES)), SPACE, " "))
    measured = lambda line: F.struct(F.xxhash64(line).alias("hash"), F.size(F.split(line, " ")).alias("words"))
    return split.select(
        "doc_id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.transform("lines", lambda line: measured(normal(line))).alias("lines"),
    )


def judge_quality(docs: DataFrame, min_documents: int = 10, min_words: int = 50) -> DataFrame:
    """Base counts and verdict per document.

    ``base_failed`` is true for fewer than ``min_words`` words, or if over half the words lie in repeated windows of
    three.  A line counts as furniture if more than ``min_documents`` documents of its host have it, however many the
    host has; copies of one text count as one document, so that copies do not reject each other.  ``left_words`` are the
    words outside such lines; a document with fewer than ``min_words`` or less than half of its words left is not kept.

    The texts are read once; the measures, which hold hashes instead of lines, are saved to the shared checkpoint
    folder.  Lines are counted by partial aggregation, so one that every document has does not load one task.

    Null texts have no words and fail.  Documents without a source form a host of their own.  Repeated rows are
    returned each.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    saved = scratch_path(spark, "quality")
    text_measures(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(saved)
    measures = spark.read.parquet(saved)
    lines = measures.select("row", "host", "text_hash", F.explode("lines").alias("line")).select("row", "host", "text_hash", "line.*")
    furniture = (
        lines.groupBy("host", "hash")
        .agg(F.count_distinct("text_hash").alias("documents"))
        .where(F.col("documents") > min_documents)
        .select("host", "hash")
    )
    removed = lines.join(furniture, ["host", "hash"]).groupBy("row").agg(F.sum("words").alias("removed_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (left >= min_words) & (2 * left >= F.col("n_words"))).alias("kept"),
        left.alias("left_words"),
    )
