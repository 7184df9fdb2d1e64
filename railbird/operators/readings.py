"""What a vision model read from a screenshot, held against the hand that was really being played; examples of past play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["reply_id", "shot_id", "player", "seat", "stage"]


def check_readings(replies: DataFrame, rejects: DataFrame, state: DataFrame, shot_hands: DataFrame, seats: DataFrame) -> DataFrame:
    """One row per player and position that a reply gives, and per seated player whom it leaves out.

    ``verdict`` is ``right``, ``wrong_seat``, ``not_seated`` (nobody of that name is in the hand) or ``missed``.  The hero
    is left out, as are replies that hold no table state and screenshots without a hand.
    """
    usable = replies.select("reply_id", "shot_id", "model").distinct().join(rejects.select("reply_id"), "reply_id", "left_anti")
    known = shot_hands.where(F.col("hand_id").isNotNull()).select("shot_id", "hero", "path", "hand_idx", "seconds_after")
    usable = usable.join(known, "shot_id")
    last = seats.groupBy("path", "hand_idx", F.col("name").alias("player")).agg(F.max_by("seat", "line_no").alias("real_seat"))
    real = usable.join(last, ["path", "hand_idx"]).where(F.col("player") != F.col("hero")).select("reply_id", "player", "real_seat", F.lit(True).alias("seated"))
    read = state.select("reply_id", "player", F.col("seat").alias("read_seat")).distinct()
    read = read.join(usable.select("reply_id", "hero"), "reply_id").where(F.col("player") != F.col("hero")).drop("hero")
    verdict = (
        F.when(F.col("real_seat").isNull(), "not_seated")
        .when(F.col("read_seat").isNull(), "missed")
        .when(F.col("read_seat") == F.col("real_seat"), "right")
        .otherwise("wrong_seat")
    )
    return read.join(real, ["reply_id", "player"], "full_outer").join(usable, "reply_id").select(
        "reply_id", "shot_id", "model", "seconds_after", "player", "read_seat", "real_seat", verdict.alias("verdict")
    )


def opponent_examples(state: DataFrame, shots: DataFrame, shot_hands: DataFrame, results: DataFrame, actions: DataFrame, examples: int = 5) -> DataFrame:
    """The latest hands before a screenshot in which an opponent was in the same position and stage, the latest first.

    Every hand carries the latest few up to it, so a screenshot needs only the last hand before it, and a player with many
    hands and screenshots gives no more rows than both together.  The hand that was being played is left out.
    """
    hands = results.where(F.col("played_at").isNotNull()).select("player", "path", "hand_idx", "hand_id", "played_at", "net")
    places = actions.select("path", "hand_idx", "player", "seat", "stage").distinct().join(hands, ["path", "hand_idx", "player"])
    situation = Window.partitionBy("player", "seat", "stage")
    hand = F.struct("played_at", "hand_id", "path", "hand_idx", "net")
    latest = F.collect_list(hand).over(situation.orderBy("played_at", "hand_id").rowsBetween(-examples, 0))
    places = places.select("player", "seat", "stage", F.col("played_at").alias("at"), F.lit(1).alias("order"), latest.alias("latest"), "hand_id")

    asked = state.select(*STATE).dropna(subset=["player", "seat", "stage"]).distinct().join(shots.select("shot_id", F.col("captured_at").alias("at")), "shot_id").withColumn("order", F.lit(0))
    # At the very same time a screenshot comes before the hand.
    so_far = situation.orderBy("at", "order", "hand_id").rowsBetween(Window.unboundedPreceding, -1)
    both = asked.unionByName(places, allowMissingColumns=True).withColumn("latest", F.last("latest", ignorenulls=True).over(so_far))
    asked = both.where("order = 0 and latest is not null").select(*STATE, "latest")
    played = shot_hands.select("shot_id", F.col("hand_id").alias("now"))
    asked = asked.join(played, "shot_id", "left").withColumn("past", F.filter("latest", lambda h: ~h["hand_id"].eqNullSafe(F.col("now"))))
    chosen = F.slice(F.sort_array("past", asc=False), 1, examples)
    rows = asked.select(*STATE, F.posexplode(chosen).alias("place", "h")).select(*STATE, (F.col("place") + 1).alias("example_no"), "h.*")

    made = actions.where(F.col("action").isNotNull()).groupBy("path", "hand_idx", "player").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "sub", "stage", "action"))).alias("made")
    )
    told = F.transform(F.coalesce("made", F.array().cast("array<struct<line_no:long,sub:int,stage:string,action:string>>")), lambda a: F.struct(a["stage"].alias("stage"), a["action"].alias("action")))
    return rows.join(made, ["path", "hand_idx", "player"], "left").select(*STATE, "example_no", "hand_id", "played_at", told.alias("actions"), "net")
