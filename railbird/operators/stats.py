"""Per-player statistics over the action table.

All statistics about a player in a hand need the rows of that ``(player,
hand_id)`` pair together, wherever the hand's copies were parsed.  The jobs
therefore shuffle the narrow projection of the action table once, by
``(player, hand_id)``, and aggregate to one row per ``(player, hand_id, seat,
stage)``.  Both statistics tables are derived from that fact table: the
per-hand and per-hand-and-stage aggregates then run on the same partitioning
without another exchange, and only the final roll-ups (with map-side partial
aggregation) shuffle again.  Keys are never salted: ``(player, hand_id)`` has at
most a few rows per key, and the roll-ups combine partial sums before their
shuffle, so a player with a quarter of all hands costs one partial row per task.

NULL keys form their own groups in aggregations but never match in joins; a
payout to someone without a seat line has a NULL player and gets no position,
investment or winnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions import patterns as P
from railbird.functions.columns import MONEY, action_flags, street_name, street_ordinal
from railbird.functions.partitions import partition_by

FLAGS = [flag for flag, _ in P.ACTION_WORDS]
WON_FLAGS = ["check", "call", "bet", "raise"]
PH = ["player", "hand_id"]


def _exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` of two dollar amounts, without the rounding error of doubles."""
    return (a.cast(MONEY) - b.cast(MONEY)).cast("double")


def _exact_sum(amount: str) -> Column:
    return F.sum(F.col(amount).cast(MONEY)).cast("double")


# ------------------------------------------------------------ row-level views


def action_features(actions: DataFrame) -> DataFrame:
    """Every action row with the street ordinal and the five action flags."""
    return actions.select("*", street_ordinal(F.col("stage")).alias("stage_aux"), *action_flags(F.col("action")))


def actions_with_hand_won(actions: DataFrame) -> DataFrame:
    """Every action row marked with whether its player won that hand id.

    ``hand_won`` is 1 when the player's largest payout over all rows of the hand
    id is positive, NULL for a NULL player; the ``_won`` flags multiply it in.
    """
    w = Window.partitionBy(*PH)
    feats = action_features(actions)
    won = (
        F.when(F.col("player").isNull(), F.lit(None).cast("int"))
        .when(F.max("chips_won").over(w) > 0, F.lit(1))
        .otherwise(F.lit(0))
    )
    out = feats.withColumn("hand_won", won)
    return out.withColumns({f"{f}s_won": F.col(f) * F.col("hand_won") for f in WON_FLAGS})


# -------------------------------------------------- per player-hand reductions


def hand_activity(actions: DataFrame) -> DataFrame:
    feats = action_features(actions)
    out = feats.groupBy(*PH).agg(
        F.max("chips_inicial").alias("chips_inicial"),
        F.max("stage_aux").alias("max_stage_aux"),
        *[F.sum(f).alias(f"n_{f}s") for f in FLAGS],
    )
    return out.select(
        *PH,
        "chips_inicial",
        "max_stage_aux",
        street_name(F.col("max_stage_aux")).alias("max_stage"),
        *[f"n_{f}s" for f in FLAGS],
    )


def hand_investment(actions: DataFrame) -> DataFrame:
    return actions.groupBy(*PH).agg(_exact_difference(F.max("chips_inicial"), F.min("chips")).alias("hand_invest"))


def hand_winnings(actions: DataFrame) -> DataFrame:
    """Largest single payout at showdown per player and hand id (not the sum)."""
    shown = actions.where((F.col("stage") == "showdown") & F.col("winner").isNotNull())
    return shown.groupBy(*PH).agg(F.max("chips_won").alias("chips_won"))


def hand_seats(actions: DataFrame) -> DataFrame:
    return actions.select("player", "hand_id", "seat").distinct()


# ------------------------------------------------------------- the fact table


def player_hand_stage(actions: DataFrame) -> DataFrame:
    """One row per (player, hand_id, seat, stage), hash-partitioned by (player, hand_id).

    Carries the five flag sums and what the per-hand statistics need: largest
    starting stack, lowest stack, largest payout, and largest showdown payout.
    """
    narrow = actions.select(
        "player",
        "hand_id",
        "seat",
        "stage",
        *action_flags(F.col("action")),
        "chips_inicial",
        "chips",
        "chips_won",
        F.when((F.col("stage") == "showdown") & F.col("winner").isNotNull(), F.col("chips_won")).alias("cw_showdown"),
    )
    return (
        partition_by(narrow, *PH)
        .groupBy("player", "hand_id", "seat", "stage")
        .agg(
            *[F.sum(f).alias(f"n_{f}s") for f in FLAGS],
            F.max("chips_inicial").alias("max_chips_inicial"),
            F.min("chips").alias("min_chips"),
            F.max("chips_won").alias("max_chips_won"),
            F.max("cw_showdown").alias("max_cw_showdown"),
        )
    )


def merge_player_hand_stage(partials: DataFrame) -> DataFrame:
    """Combine partial fact rows of the same key (from several batches) into one.

    Sums add, extremes combine; the result keeps the (player, hand_id)
    partitioning of :func:`player_hand_stage`.
    """
    return (
        partition_by(partials, *PH)
        .groupBy("player", "hand_id", "seat", "stage")
        .agg(
            *[F.sum(f"n_{f}s").alias(f"n_{f}s") for f in FLAGS],
            F.max("max_chips_inicial").alias("max_chips_inicial"),
            F.min("min_chips").alias("min_chips"),
            F.max("max_chips_won").alias("max_chips_won"),
            F.max("max_cw_showdown").alias("max_cw_showdown"),
        )
    )


def _with_outcome(facts: DataFrame) -> DataFrame:
    won = F.coalesce(F.col("chips_won"), F.lit(0.0))
    inv = F.col("hand_invest")
    return facts.withColumn("chips_won", won).withColumns(
        {
            "lose_hand": F.when((inv > 0) & (F.col("chips_won") <= 0), 1).otherwise(0),
            "win_hand": F.when(F.col("chips_won") > 0, 1).otherwise(0),
            "no_win_lose_hand": F.when((inv <= 0) & (F.col("chips_won") <= 0), 1).otherwise(0),
        }
    )


def mark_hands(phs: DataFrame) -> DataFrame:
    """Add per-(player, hand_id) values to every fact row, as windows on its partitioning.

    Adds the hand's starting stack, last street, action totals, investment,
    largest showdown payout, ``hand_won`` (NULL for a NULL player) and
    ``seat_first``, true on one row per (player, hand_id, seat).  Both
    statistics tables are roll-ups of these rows, so a checkpoint of them
    serves both with no further shuffle of fact rows.
    """
    w = Window.partitionBy(*PH)
    first = Window.partitionBy("player", "hand_id", "seat").orderBy("stage")
    won = (
        F.when(F.col("player").isNull(), F.lit(None).cast("long"))
        .when(F.max("max_chips_won").over(w) > 0, F.lit(1))
        .otherwise(F.lit(0))
    )
    return phs.select(
        "*",
        F.max("max_chips_inicial").over(w).alias("hand_chips_inicial"),
        F.max(street_ordinal(F.col("stage"))).over(w).alias("hand_max_stage_aux"),
        *[F.sum(f"n_{f}s").over(w).alias(f"hand_n_{f}s") for f in FLAGS],
        _exact_difference(F.max("max_chips_inicial").over(w), F.min("min_chips").over(w)).alias("hand_invest"),
        F.max("max_cw_showdown").over(w).alias("hand_chips_won"),
        won.alias("hand_won"),
        (F.row_number().over(first) == 1).alias("seat_first"),
    )


def player_hand_facts_from(marked: DataFrame) -> DataFrame:
    """Player-hand facts from :func:`mark_hands` rows, without another shuffle.

    Equal to left-joining hand_activity with hand_investment, hand_seats and
    hand_winnings on (player, hand_id): a player with two positions in one hand
    id gets two rows, and a NULL player matches nothing (its payouts have no
    seat, so it has one row).
    """
    matched = F.col("player").isNotNull()
    facts = marked.where(F.col("seat_first")).select(
        *PH,
        F.col("hand_chips_inicial").alias("chips_inicial"),
        F.col("hand_max_stage_aux").alias("max_stage_aux"),
        street_name(F.col("hand_max_stage_aux")).alias("max_stage"),
        *[F.col(f"hand_n_{f}s").alias(f"n_{f}s") for f in FLAGS],
        F.when(matched, F.col("hand_invest")).alias("hand_invest"),
        F.when(matched, F.col("seat")).alias("seat"),
        F.when(matched, F.col("hand_chips_won")).alias("chips_won"),
    )
    return _with_outcome(facts)


def player_hand_facts(actions: DataFrame) -> DataFrame:
    """One row per player and hand: reach, actions, investment, position, outcome."""
    return player_hand_facts_from(mark_hands(player_hand_stage(actions)))


def stages_reached(facts: DataFrame) -> DataFrame:
    """Per player, last street reached and position: hands, outcomes and action totals.

    Facts have one row per (player, hand_id, seat), so counting hand ids per
    group needs no distinct aggregation.
    """
    return facts.groupBy("player", "max_stage", "seat").agg(
        F.count("hand_id").alias("stage_reached"),
        F.sum("win_hand").cast("long").alias("hands_won"),
        F.sum("lose_hand").cast("long").alias("hands_lost"),
        F.sum("no_win_lose_hand").cast("long").alias("hands_null"),
        F.sum("n_folds").alias("hands_folds"),
        F.sum("n_checks").alias("n_checks"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_bets").alias("n_bets"),
        F.sum("n_raises").alias("n_raises"),
    )


def by_stage_from(marked: DataFrame) -> DataFrame:
    """Street statistics from :func:`mark_hands` rows.

    Each fact row is one distinct hand id of its (player, seat, stage) group,
    so counting rows counts hands; the ``_won`` totals weight each row's
    action counts by ``hand_won``.
    """
    out = marked.groupBy("player", "seat", "stage").agg(
        F.count("hand_id").alias("n_hands"),
        *[F.sum(f"n_{f}s").alias(f"n_{f}s") for f in FLAGS],
        *[
            F.coalesce(F.sum(F.col(f"n_{f}s") * F.col("hand_won")), F.lit(0)).cast("long").alias(f"n_{f}s_won")
            for f in WON_FLAGS
        ],
    )
    return with_raise_ratios(out)


def with_raise_ratios(stats: DataFrame) -> DataFrame:
    """raises per hand and share of raises in won hands, as fractions (NULL on 0/0)."""
    return stats.withColumns(
        {
            "raises_per_hand": F.try_divide(F.col("n_raises").cast("double"), F.col("n_hands")),
            "per_raises_won": F.try_divide(F.col("n_raises_won").cast("double"), F.nullif(F.col("n_raises"), F.lit(0))),
        }
    )


def by_stage(actions: DataFrame) -> DataFrame:
    """Per player, position and stage: hands, actions, actions in won hands, ratios."""
    return by_stage_from(mark_hands(player_hand_stage(actions)))


# --------------------------------------------------------------- roll-ups


def player_totals(facts: DataFrame) -> DataFrame:
    seated = facts.where(F.col("player").isNotNull())
    return seated.groupBy("player").agg(
        F.count_distinct("hand_id").alias("n_hands"),
        F.sum("win_hand").cast("long").alias("hands_won"),
        F.sum("lose_hand").cast("long").alias("hands_lost"),
        F.sum("no_win_lose_hand").cast("long").alias("hands_null"),
        *[F.sum(f"n_{f}s").alias(f"n_{f}s") for f in FLAGS],
        _exact_sum("chips_won").alias("total_won"),
    )


def position_totals(facts: DataFrame) -> DataFrame:
    out = facts.groupBy("seat").agg(
        F.count(F.lit(1)).alias("player_hands"),
        F.sum("win_hand").cast("long").alias("hands_won"),
        F.sum("lose_hand").cast("long").alias("hands_lost"),
        F.sum("no_win_lose_hand").cast("long").alias("hands_null"),
        F.sum("n_raises").alias("n_raises"),
    )
    return out.withColumn("win_share", F.col("hands_won") / F.col("player_hands"))


def street_reach_by_position(facts: DataFrame) -> DataFrame:
    seated = facts.where(F.col("seat").isNotNull())
    ms = F.col("max_stage")

    def share(stages: list[str]) -> F.Column:
        return F.count(F.when(ms.isin(stages), 1)) / F.count(F.lit(1))

    return seated.groupBy("seat").agg(
        F.count(F.lit(1)).alias("player_hands"),
        share(["flop", "turn", "river"]).alias("reach_flop"),
        share(["turn", "river"]).alias("reach_turn"),
        share(["river"]).alias("reach_river"),
    )


def raise_rate_by_position(street_stats: DataFrame) -> DataFrame:
    kept = street_stats.where(F.col("seat").isNotNull() & F.col("stage").isin(P.STREETS))
    out = kept.groupBy("seat", "stage").agg(
        F.sum("n_hands").alias("n_hands"),
        F.sum("n_raises").alias("n_raises"),
        F.sum("n_raises_won").alias("n_raises_won"),
    )
    return with_raise_ratios(out)


def player_position_profile(actions: DataFrame) -> DataFrame:
    """Per player and position: share of hands voluntarily played before the flop, and share raised.

    Posting blinds, checking and folding are not voluntary play.  Copies of a hand count once.
    """
    preflop = action_features(actions).where(
        (F.col("stage") == "preflop") & F.col("player").isNotNull() & F.col("seat").isNotNull()
    )
    hands = preflop.groupBy("player", "seat", "hand_id").agg(
        F.max(F.greatest("call", "bet", "raise")).alias("played"), F.max("raise").alias("raised")
    )
    totals = hands.groupBy("player", "seat").agg(
        F.count("hand_id").alias("n_hands"), F.sum("played").alias("n_played"), F.sum("raised").alias("n_raised")
    )
    return totals.withColumns(
        {"played_share": F.col("n_played") / F.col("n_hands"), "raised_share": F.col("n_raised") / F.col("n_hands")}
    )


def combo(text: Column) -> Column:
    """The two cards in the first brackets as ``AKs``, ``T9o`` or ``77``; NULL when they do not hold exactly two cards."""
    ranks = "23456789TJQKA"
    cards = r"^[^\[]*\[([2-9TJQKA])([cdhs]) ([2-9TJQKA])([cdhs])\]"
    one, other = F.regexp_extract(text, cards, 1), F.regexp_extract(text, cards, 3)
    suited = F.when(F.regexp_extract(text, cards, 2) == F.regexp_extract(text, cards, 4), "s").otherwise("o")
    falling = F.position(one, F.lit(ranks)) > F.position(other, F.lit(ranks))
    return (
        F.when(one == "", F.lit(None).cast("string"))
        .when(one == other, F.concat(one, other))
        .when(falling, F.concat(one, other, suited))
        .otherwise(F.concat(other, one, suited))
    )


def _combo(action: Column) -> Column:
    """The cards that an action shows, NULL for other actions."""
    return F.when(action.contains("shows"), combo(action))


def shown_ranges(actions: DataFrame) -> DataFrame:
    """Starting hands shown at showdown per player and position, and how many were raised preflop or won.

    The rows of a player's hand are reduced to one before the roll-up, so copies of a hand count once.
    """
    shown = F.when((F.col("stage") == "showdown") & F.col("seat").isNotNull(), _combo(F.col("action")))
    feats = action_features(actions).where(F.col("player").isNotNull()).withColumn("combo", shown)
    hands = feats.groupBy(*PH).agg(
        F.max(F.when(F.col("stage") == "preflop", F.col("raise")).otherwise(0)).alias("raised"),
        F.when(F.max("chips_won") > 0, 1).otherwise(0).alias("won"),
        F.collect_set(F.when(F.col("combo").isNotNull(), F.struct("seat", "combo"))).alias("shown"),
    )
    return hands.select("player", "raised", "won", F.inline("shown")).groupBy("player", "seat", "combo").agg(
        F.count(F.lit(1)).alias("n_shown"), F.sum("raised").cast("long").alias("n_raised"), F.sum("won").cast("long").alias("n_won")
    )


def table_activity(actions: DataFrame) -> DataFrame:
    return actions.groupBy("table").agg(
        F.count_distinct("hand_id").alias("n_hands"),
        F.count_distinct("player").alias("n_players"),
        F.coalesce(_exact_sum("chips_won"), F.lit(0.0)).alias("total_collected"),
    )


def top_winners(winnings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` players with the largest summed showdown winnings.

    The ordering is a distributed top-k (per-partition top ``n``, then a merge),
    so no task ever holds more than ``n`` rows per partition.  Sums are exact to
    the cent, so equal totals rank by name.
    """
    per_player = (
        winnings.where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.sum(F.col("chips_won").cast("decimal(18,2)")).alias("total_won"), F.count(F.when(F.col("chips_won") > 0, 1)).alias("n_won_hands"))
    )
    top = per_player.orderBy(F.col("total_won").desc(), F.col("player").asc()).limit(n)
    w = Window.orderBy(F.col("total_won").desc(), F.col("player").asc())
    return top.select(F.row_number().over(w).alias("rank"), "player", F.col("total_won").cast("double").alias("total_won"), "n_won_hands")


def preview(stats: DataFrame, keys: list[str], columns: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows by key (NULLs first) and the whole table's row count."""
    total = stats.select(F.count(F.lit(1))).scalar()
    first = stats.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    return first.select(*keys, *columns, total.alias("total_rows"))


# -------------------------------------------------------- approximate answers


def approx_hands_per_player(actions: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct hands per group; a group's sketch is as small as its number of hands allows."""
    return actions.groupBy("player", "seat", "stage").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hand_id", lg_config_k)).alias("n_hands_approx")
    )


def pot_quantiles_by_street(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of the pot at the end of each street, over hand occurrences.

    The last row of a street is found per hand occurrence; since a hand's rows
    sit in one partition, map-side partial aggregation reduces them to one row
    per hand and street before the shuffle.
    """
    streets = actions.where(F.col("stage").isin(P.STREETS))
    ends = streets.groupBy("path", "hand_idx", "stage").agg(
        F.max_by("pot", F.struct("line_no", "sub")).alias("pot")
    )
    q = F.percentile_approx("pot", [0.5, 0.9], accuracy)
    return ends.groupBy("stage").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "stage", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def stack_quantiles_by_stakes(roster_with_stakes: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("chips_inicial", [0.5, 0.9, 0.99], accuracy)
    return (
        roster_with_stakes.groupBy("stakes_sb", "stakes_bb")
        .agg(F.count(F.lit(1)).alias("n_seats"), q.alias("q"))
        .select("stakes_sb", "stakes_bb", "n_seats", *[F.col("q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])
    )


def approx_distinct_opponents(members: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct table-mates per player, without forming pairs.

    ``members`` has one row per (path, hand_idx, name) seat line.  Each hand gets
    one HyperLogLog sketch of its names; a player's sketches are merged (a
    partial aggregation, so heavy players cost one sketch per task) and the
    player's own name, present in every one of them, is subtracted.
    """
    hands = members.groupBy("path", "hand_idx").agg(
        F.hll_sketch_agg("name", lg_config_k).alias("sketch"),
        F.collect_set("name").alias("names"),
    )
    per_member = hands.select(F.explode("names").alias("player"), "sketch")
    merged = per_member.groupBy("player").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "player", F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(0)).cast("long").alias("n_opponents_approx")
    )
