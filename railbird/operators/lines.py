"""Betting lines: the decisions of a player in a hand, and the patterns that many lines have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.functions import patterns as P
from railbird.operators.stats import FLAGS, action_features
from railbird.session import scratch_path


def player_lines(results: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per hand and player with decisions: ``hand_id, player, line, won``.

    A decision is a row of a street with exactly one action, such as ``flop bet``.  ``results`` names the occurrence of a
    hand that counts.
    """
    kinds = F.filter(F.array(*[F.when(F.col(f) == 1, F.lit(f)) for f in FLAGS]), lambda f: f.isNotNull())
    made = action_features(actions.where(F.col("stage").isin(P.STREETS))).withColumn("kinds", kinds).where(F.size("kinds") == 1)
    made = made.select("path", "hand_idx", "player", F.struct("line_no", "sub", F.concat_ws(" ", "stage", F.col("kinds")[0]).alias("decision")).alias("d"))
    lines = made.groupBy("path", "hand_idx", "player").agg(F.array_sort(F.collect_list("d"))["decision"].alias("line"))
    return lines.join(results.select("hand_id", "path", "hand_idx", "player", "net"), ["path", "hand_idx", "player"]).select(
        "hand_id", "player", "line", (F.col("net") > 0).alias("won")
    )


def common_patterns(lines: DataFrame, least_share: float = 0.01) -> DataFrame:
    """The patterns that at least ``least_share`` of all ``lines`` (``line, won``) hold: ``pattern, n_lines, n_won``.

    A line holds a pattern if its decisions occur in that order, adjacent or not.  Patterns grow by one decision per
    round.  What is left of a line after the earliest place of the pattern decides how it can go on, so lines with the
    same rest are merged, and only rests of common patterns are carried on.
    """
    spark = lines.sparkSession
    saved = scratch_path(spark, "lines")
    rests = lines.groupBy(F.array().cast("array<string>").alias("pattern"), F.col("line").alias("rest")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("won"), 1)).alias("n_won")
    )
    rests.write.parquet(saved)
    rests = spark.read.parquet(saved)
    total = rests.agg(F.sum("n_lines")).first()[0] or 0
    found = rests.limit(0).select("pattern", "n_lines", "n_won")
    while True:
        following = scratch_path(spark, "patterns")
        longer = rests.select("*", F.explode(F.array_distinct("rest")).alias("next")).select(
            F.concat("pattern", F.array("next")).alias("pattern"),
            F.slice("rest", (F.array_position("rest", F.col("next")) + 1).cast("int"), F.size("rest")).alias("rest"),
            "n_lines", "n_won",
        )
        longer.groupBy("pattern", "rest").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_won").alias("n_won")).write.parquet(following)
        grown = spark.read.parquet(following)
        common = grown.groupBy("pattern").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_won").alias("n_won")).where(F.col("n_lines") >= least_share * total)
        if common.isEmpty():
            break
        found = found.unionByName(common)
        rests = grown.join(common.select("pattern"), "pattern", "left_semi")
    return found.select(F.array_join("pattern", ", ").alias("pattern"), "n_lines", "n_won")
