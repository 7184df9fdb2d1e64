"""From a table of documents to training sequences: filters, deduplication, decontamination and packing.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, base)``, where ``docs`` is what the stage before
kept and ``base`` the folder of stored tables, and returns a DataFrame; all but the last return the columns of
``documents``.  ``run`` writes each result as Parquet and reads it for the next stage, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.llm import decontamination, packing, simhash, suffixes, toxicity
from railbird.llm.queries import SEQUENCE_VOCABULARY, vocabulary
from railbird.llm.tables import read_table
from railbird.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a classifier, trained on all labelled ones, takes for toxic go."""
    model = toxicity.fit_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return toxicity.drop_toxic(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays, and of a row stored several times one."""
    found = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    kept = docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def without_earlier_strings(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Strings of 100 bytes that start earlier in the corpus are cut out; documents that this leaves without text go."""
    marked = docs.withColumn("blank_before", F.coalesce(F.trim("text") == "", F.lit(True)))
    kept = suffixes.cut_earlier_strings(marked).where("blank_before or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokens of all documents, packed into training sequences."""
    return packing.pack_documents(docs, vocabulary(SEQUENCE_VOCABULARY))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated strings", without_earlier_strings),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` in ``base``; returns the packed pieces."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
