"""Jobs over a folder of stored tables: each applies one operator to its whole table and returns what it found."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.llm import (
    chat,
    collocations,
    decontamination,
    language_model,
    licences,
    manifest,
    packing,
    passage_quality,
    passages,
    quality,
    simhash,
    suffixes,
    toxicity,
)
from railbird.llm.tables import in_fold, read_table, texts

SEQUENCE_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), vocabulary(SEQUENCE_VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, by a model that has seen the labels of four fifths of the documents."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_earlier_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that start earlier in the corpus."""
    found = suffixes.remove_earlier_strings(read_table(spark, base, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    found = passages.remove_repeated_passages(read_table(spark, base, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items that each document holds, with the number of changed characters."""
    return decontamination.find_benchmark_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Base counts of each document, and whether it is worth keeping."""
    return quality.judge_quality(read_table(spark, base, "documents")).drop("left_words")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How good each document is, by a model that has seen the labels of four fifths of the documents."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = passage_quality.fit_quality(docs, labels.where(~held_out))
    return passage_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is, by a model and word counts that have not seen one fifth of the documents."""
    docs, subwords = read_table(spark, base, "documents"), vocabulary(SEQUENCE_VOCABULARY)
    held_out = in_fold(F.col("doc_id"), 5, 1)
    model = language_model.fit_language_model(docs.where(~held_out), subwords)
    return language_model.score_texts(docs, ~held_out, model, subwords).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in all documents, with their family and how sure it is."""
    return licences.fit_and_find_licences(read_table(spark, base, "documents"))


def repaired_conversations(spark: SparkSession, base: str) -> DataFrame:
    """All conversations with their roles in legal order, rendered turn by turn."""
    return chat.repair_conversations(read_table(spark, base, "conversations"))


def collocations_by_language(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language whose parts belong together most."""
    return collocations.find_collocations(read_table(spark, base, "documents"))


def tampered_rows(spark: SparkSession, base: str) -> DataFrame:
    """The hash tree over all documents, and a trial of it: one row in seven is checked with a wrong length."""
    docs, columns = read_table(spark, base, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    digest = manifest.leaf([F.col(c) for c in columns])
    wrong = manifest.leaf([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    rows = docs.select("doc_id", "lang", digest.alias("digest"), F.when(in_fold(F.col("doc_id"), 7, 0), wrong).alias("wrong"))
    found = manifest.check_rows(rows.select("doc_id", "lang", "digest", F.coalesce("wrong", "digest").alias("found")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified"
    )
