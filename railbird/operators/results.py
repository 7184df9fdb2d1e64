"""What players really won or lost: results per hand, playing sessions, and the hand behind a screenshot.

The statistics in :mod:`railbird.operators.stats` credit showdown payouts only.  The results here follow the money:
what a player put in, what came back uncalled, and every pot collected, with or without a showdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.columns import MONEY, money
from railbird.operators import hands as H

# Money lines.  The name is everything before the last match of the verb, as names may hold ``: `` themselves.
PUT_IN = r"(?d)^(.+): (?:posts .*?|calls |bets )\$(\d+(?:\.\d+)?)"
RAISE = r"(?d)^(.+): raises \$\d+(?:\.\d+)? to \$(\d+(?:\.\d+)?)"
RETURNED = r"(?d)^Uncalled bet \(\$(\d+(?:\.\d+)?)\) returned to (.+?)\s*$"
COLLECTED = r"(?d)^(.+) collected \$(\d+(?:\.\d+)?) from "

RESULT_COLUMNS = ["hand_id", "player", "path", "hand_idx", "table", "stakes_bb", "played_at",
                  "put_in", "returned", "collected", "net"]


def played_at(date_time: Column) -> Column:
    """The ``yyyy/MM/dd HH:mm:ss`` a header's date text starts with, read as UTC; NULL if it is no valid time."""
    return F.try_to_timestamp(F.concat(F.substring(date_time, 1, 19), F.lit("+0000")), F.lit("yyyy/MM/dd HH:mm:ssxx"))


def _money_line(b: Column) -> Column:
    """A body line as (stage, kind, name, amount), or NULL when it moves no money."""

    def move(kind: str, pattern: str, name: int, amount: int) -> Column:
        return F.when(
            F.regexp_extract(b["line"], pattern, name) != "",
            F.struct(
                b["stage"].alias("stage"),
                F.lit(kind).alias("kind"),
                F.regexp_extract(b["line"], pattern, name).alias("name"),
                money(F.regexp_extract(b["line"], pattern, amount)).alias("amount"),
            ),
        )

    moves = F.coalesce(
        move("raise", RAISE, 1, 2), move("put", PUT_IN, 1, 2), move("returned", RETURNED, 2, 1), move("collected", COLLECTED, 1, 2)
    )
    return F.when(F.contains(b["line"], F.lit("$")), moves)


def _total(moves: Column, kind: str) -> Column:
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(moves, zero, lambda total, m: F.when(m["kind"] == kind, (total + m["amount"]).cast(MONEY)).otherwise(total))


def _put_in(moves: Column) -> Column:
    """Sum of one player's payments in line order; a raise tops up what the street already holds to its total."""
    zero = F.lit(0).cast(MONEY)
    start = F.struct(F.lit("").alias("stage"), zero.alias("street"), zero.alias("total"))

    def step(acc: Column, m: Column) -> Column:
        before = F.when(acc["stage"] == m["stage"], acc["street"]).otherwise(zero)
        after = F.when(m["kind"] == "raise", m["amount"]).otherwise(before + m["amount"]).cast(MONEY)
        return F.struct(m["stage"].alias("stage"), after.alias("street"), (acc["total"] + after - before).cast(MONEY).alias("total"))

    paid = F.filter(moves, lambda m: m["kind"].isin("put", "raise"))
    return F.aggregate(paid, start, step, lambda acc: acc["total"])


def hand_results(files: DataFrame) -> DataFrame:
    """One row per hand and seated player: money put in, returned, collected, and the net of them.

    Only accepted hands that reach their summary count, and of the copies of a hand id the first by path and position.
    Each hand is reduced to its players' totals inside its own row, so one small row per hand is shuffled.
    """
    parsed = H.parse_hands(H.split_hands(H.read_histories(files)), with_events=False).where(F.col("error").isNull())
    body = F.col("parsed.body")
    summary = F.array_position(F.transform(body, lambda b: (b["kind"] == "marker") & (b["stage"] == "summary")), F.lit(True))
    names = F.array_distinct(F.transform("parsed.roster", lambda r: r["name"]))

    def player_totals(moves: Column) -> Column:
        def totals(name: Column) -> Column:
            return H.let(
                F.filter(moves, lambda m: m["name"] == name),
                lambda own: F.struct(
                    name.alias("player"),
                    _put_in(own).alias("put_in"),
                    _total(own, "returned").alias("returned"),
                    _total(own, "collected").alias("collected"),
                ),
            )

        return F.transform(names, totals)

    before_summary = F.slice(body, F.lit(1), F.greatest(F.col("summary") - 1, F.lit(0)).cast("int"))
    moves = F.filter(F.transform(before_summary, _money_line), lambda m: m.isNotNull())
    per_hand = (
        parsed.withColumn("summary", summary)
        .where(F.col("summary") > 0)
        .select("hand_id", F.struct("path", "hand_idx", "table", "stakes_bb", "date_time", H.let(moves, player_totals).alias("players")).alias("h"))
    )
    first = per_hand.groupBy("hand_id").agg(F.min_by("h", F.struct("h.path", "h.hand_idx")).alias("h"))
    rows = first.select("hand_id", "h.path", "h.hand_idx", "h.table", "h.stakes_bb", played_at(F.col("h.date_time")).alias("played_at"), F.inline("h.players"))
    net = F.col("returned") + F.col("collected") - F.col("put_in")
    return rows.withColumn("net", net).select(
        *RESULT_COLUMNS[:7], *[F.col(c).cast("double").alias(c) for c in RESULT_COLUMNS[7:]]
    )


def player_sessions(results: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each player's sessions: runs of hands, on any table, without a pause of more than ``pause_minutes``.

    Hands that start in the same slot of ``pause_minutes`` always share a session.  They are merged first, with partial
    aggregation, so that the ordered step sees at most one row per player and slot, however much somebody plays.
    """
    pause = pause_minutes * 60
    at = F.unix_seconds("played_at")
    slots = (
        results.where(F.col("played_at").isNotNull())
        .groupBy("player", F.floor(at / pause).alias("slot"))
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            F.count(F.lit(1)).alias("n_hands"),
            F.collect_set("table").alias("tables"),
            F.sum(F.col("net").cast(MONEY)).alias("net"),
        )
    )
    in_order = Window.partitionBy("player").orderBy("slot")
    gap = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(in_order))
    opened = slots.withColumn("opens", F.when(gap <= pause, 0).otherwise(1))
    return (
        opened.withColumn("session_no", F.sum("opens").over(in_order))
        .groupBy("player", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_hands").alias("n_hands"),
            F.size(F.array_distinct(F.flatten(F.collect_set("tables")))).cast("long").alias("n_tables"),
            F.sum("net").cast("double").alias("net"),
        )
    )


HAND_OF_SHOT = ["played_at", "hand_id", "path", "hand_idx", "net"]


def screenshot_hands(screenshots: DataFrame, results: DataFrame) -> DataFrame:
    """Each screenshot with the latest hand its hero had started by then; NULLs when there is none.

    Hands and screenshots meet per player and day.  The last hand of earlier days comes from one row per player and
    day, so a hero with a large share of all hands is spread over the days.  ``results`` is read twice: pass a saved
    table.
    """
    shots = screenshots.select("shot_id", "hero", "captured_at")
    hands = results.where(F.col("played_at").isNotNull()).select(
        F.col("player").alias("hero"), F.col("played_at").alias("at"), F.struct(*HAND_OF_SHOT).alias("hand")
    )
    hands = hands.withColumn("day", F.floor(F.unix_seconds("at") / 86400))
    known = shots.where(F.col("hero").isNotNull()).withColumn("at", F.col("captured_at"))
    known = known.withColumn("day", F.floor(F.unix_seconds("at") / 86400))

    # Structs compare by played_at, then hand_id; the default frame takes in hands of the very same time.
    so_far = Window.partitionBy("hero", "day").orderBy("at")
    same_day = (
        known.unionByName(hands, allowMissingColumns=True)
        .withColumn("hand", F.max("hand").over(so_far))
        .where(F.col("shot_id").isNotNull())
    )
    earlier = Window.partitionBy("hero").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = hands.groupBy("hero", "day").agg(F.max("hand").alias("last")).unionByName(
        known.select("hero", "day").distinct(), allowMissingColumns=True
    )
    carried = days.groupBy("hero", "day").agg(F.max("last").alias("last")).select(
        "hero", "day", F.max("last").over(earlier).alias("carried")
    )
    found = same_day.join(carried, ["hero", "day"], "left").withColumn("hand", F.coalesce("hand", "carried"))
    found = found.select("shot_id", "hero", "captured_at", "hand")
    rows = found.unionByName(shots.where(F.col("hero").isNull()), allowMissingColumns=True)
    after = F.floor((F.unix_micros("captured_at") - F.unix_micros("hand.played_at")) / 1_000_000)
    return rows.select(
        "shot_id", "hero", "captured_at", "hand.hand_id", "hand.path", "hand.hand_idx", "hand.played_at",
        after.cast("long").alias("seconds_after"), "hand.net",
    )
