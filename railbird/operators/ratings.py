"""Players rated by whom they win against: beating strong players counts for more than beating weak ones.

In a hand, everybody who gained beats everybody who lost.  Each player has a strength ``s``, and ``a`` beats ``b`` with
probability ``s(a) / (s(a) + s(b))``.  The strengths explain the comparisons best while staying near 1: half the square of
every ``ln(s)`` counts against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.session import scratch_path


def comparisons(results: DataFrame) -> DataFrame:
    """``(player, other, n_won, n_lost)`` for every two players of whom one gained and one lost in the same hand.

    Only players of one hand are paired, so a hand gives a few pairs however many hands there are.
    """
    sides = results.groupBy("hand_id").agg(
        F.collect_list(F.when(F.col("net") > 0, F.col("player"))).alias("winners"),
        F.collect_list(F.when(F.col("net") < 0, F.col("player"))).alias("losers"),
    )
    pairs = sides.select(F.explode("winners").alias("winner"), "losers").select("winner", F.explode("losers").alias("loser"))
    pairs = pairs.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n"))
    both = F.explode(
        F.array(
            F.struct(F.col("winner").alias("player"), F.col("loser").alias("other"), F.col("n").alias("n_won"), F.lit(0).cast("long").alias("n_lost")),
            F.struct(F.col("loser").alias("player"), F.col("winner").alias("other"), F.lit(0).cast("long").alias("n_won"), F.col("n").alias("n_lost")),
        )
    )
    return pairs.select(both.alias("c")).select("c.*").groupBy("player", "other").agg(F.sum("n_won").alias("n_won"), F.sum("n_lost").alias("n_lost"))


def player_ratings(results: DataFrame, tolerance: float = 0.005, max_rounds: int = 300) -> DataFrame:
    """``(player, n_won, n_lost, strength)`` for every player of ``results`` (``hand_id, player, net``).

    Each round moves all strengths at once towards what the player's own comparisons ask for, given the others'.  The
    sum of squares of the slopes bounds how far all ``ln(strength)`` together are from the solution; rounds end when that is
    below ``tolerance``, and it is an error if ``max_rounds`` are not enough.  Groups of players who hardly meet take more.
    Only two numbers per round reach the driver.  A player without comparisons has strength 1.
    """
    spark = results.sparkSession
    saved = scratch_path(spark, "comparisons")
    comparisons(results).write.parquet(saved)
    pairs = spark.read.parquet(saved)
    rated = pairs.select("player").distinct().withColumn("level", F.lit(0.0))
    beats = 1 / (1 + F.exp(F.col("other_level") - F.col("level")))
    games = F.col("n_won") + F.col("n_lost")
    for _ in range(max_rounds):
        levels = rated.select("player", "level")
        found = pairs.join(levels, "player").join(levels.withColumnsRenamed({"player": "other", "level": "other_level"}), "other")
        sums = found.groupBy("player", "level").agg(F.sum(F.col("n_won") - games * beats).alias("pull"), F.sum(games * beats * (1 - beats)).alias("weight"))
        slope = F.col("pull") - F.col("level")
        following = scratch_path(spark, "levels")
        sums.select("player", F.col("level").alias("before"), slope.alias("slope"), (F.col("level") + 0.9 * slope / (F.col("weight") + 1)).alias("level")).write.parquet(following)
        rated = spark.read.parquet(following)
        distance, mean = rated.agg(F.sqrt(F.sum(F.col("slope") ** 2)), F.avg("level")).first()
        if distance is None or distance < tolerance:
            break
        # The solution's mean is 0; moving there at once saves many rounds.
        rated = rated.withColumn("level", F.col("level") - mean)
    else:
        raise RuntimeError(f"the ratings are still {distance:.3g} from the solution after {max_rounds} rounds")
    totals = pairs.groupBy("player").agg(F.sum("n_won").alias("n_won"), F.sum("n_lost").alias("n_lost"))
    known = totals.join(rated.select("player", F.exp("before").alias("strength")), "player")
    none = F.lit(0).cast("long")
    return results.select("player").distinct().join(known, "player", "left").select(
        "player", F.coalesce("n_won", none).alias("n_won"), F.coalesce("n_lost", none).alias("n_lost"), F.coalesce("strength", F.lit(1.0)).alias("strength")
    )
