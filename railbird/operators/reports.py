"""Ingest reports: per hand occurrence, per file and per repeated hand id.

Hand and file reports are computed from the parsed hand rows themselves, so a
hand's summary needs no join back to its action rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.functions.columns import normalise_line_ends, strip_white
from railbird.operators import hands as H


def hand_summaries(files: DataFrame) -> DataFrame:
    """One row per accepted hand occurrence: seats, events, final pot, payouts."""
    parsed = (
        H.parse_hands(H.split_hands(H.read_histories(files)))
        .where(F.col("error").isNull())
        .select(*H.HAND_KEY, "hand_id", "table", "stakes_sb", "stakes_bb", "parsed.roster", "parsed.events")
    )
    last = F.try_element_at(F.col("events"), F.lit(-1))
    payouts = F.filter(F.col("events"), lambda e: e["winner"].isNotNull())
    return parsed.select(
        *H.HAND_KEY,
        "hand_id",
        "table",
        "stakes_sb",
        "stakes_bb",
        F.size(F.array_distinct(F.transform("roster", lambda r: r["name"]))).cast("long").alias("n_seated"),
        F.size("events").cast("long").alias("n_events"),
        last["pot"].cast("double").alias("final_pot"),
        last["stage"].alias("last_stage"),
        F.size(payouts).cast("long").alias("n_payouts"),
        F.aggregate(payouts, F.lit(0).cast("decimal(38,6)"), lambda acc, e: acc + e["chips_won"])
        .cast("double")
        .alias("total_collected"),
    )


def file_ingest_report(files_with_length: DataFrame) -> DataFrame:
    """Per file: bytes, hand blocks, accepted and rejected hands, action rows.

    Files with no hand block keep a row.  Hands of one file are produced in the
    task that read it, so the partial aggregation leaves one row per file before
    the shuffle.
    """
    pieces = F.split(strip_white(normalise_line_ends(F.col("text"))), "\n\n\n", -1)
    blocks = files_with_length.select(
        "path", "length", F.explode_outer(F.transform(pieces, lambda p: strip_white(p))).alias("hand_text")
    ).withColumn("hand_idx", F.lit(0).cast("long"))
    parsed = H.parse_hands(blocks)
    is_hand = F.col("hand_text").isNotNull() & (F.col("hand_text") != "")
    per_block = parsed.select(
        "path",
        "length",
        F.when(is_hand & F.col("error").isNull(), 1).otherwise(0).alias("ok"),
        F.when(is_hand & F.col("error").isNotNull(), 1).otherwise(0).alias("bad"),
        F.coalesce(F.size("parsed.events"), F.lit(0)).alias("rows"),
    )
    return per_block.groupBy("path").agg(
        F.first("length").alias("bytes"),
        (F.sum("ok") + F.sum("bad")).cast("long").alias("n_blocks"),
        F.sum("ok").cast("long").alias("n_accepted"),
        F.sum("bad").cast("long").alias("n_rejected"),
        F.sum("rows").cast("long").alias("n_rows"),
    )


def duplicate_hands(files: DataFrame) -> DataFrame:
    """Hand ids occurring in more than one hand occurrence, and whether copies agree.

    Only a digest of each hand's text travels through the shuffle.
    """
    hands = H.with_header(H.split_hands(H.read_histories(files))).where(F.col("error").isNull())
    digests = hands.select("hand_id", "path", F.sha2("hand_text", 256).alias("digest"))
    out = digests.groupBy("hand_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("path").alias("n_files"),
        (F.min("digest") == F.max("digest")).alias("identical"),
    )
    return out.where(F.col("n_copies") > 1)
