"""Model replies describing table screenshots, parsed into table state.

A reply is prose followed by ``player_info = `` and a Python-style literal in
one of two layouts: three parallel lists ``{'player': [...], 'stage': [...],
'seat': [...]}`` or one entry per player ``{name: {'game_phase': ...,
'table_position': ...}}``.  The literal is read with Spark's JSON reader
(single quotes allowed); a literal it cannot read, or whose values are not all
strings, is rejected with a reason rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.functions import patterns as P

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"}
COLUMNAR_KEYS = ["player", "seat", "stage"]
NESTED_KEYS = ["game_phase", "table_position"]


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per screenshot: the latest by replied_at, then by reply_id.

    A single partially aggregated ``max_by`` per shot, so retries and stored
    twice rows cost no window sort.
    """
    latest = F.max_by(
        F.struct("reply_id", "reply", "model", "replied_at"), F.struct("replied_at", "reply_id")
    )
    return replies.groupBy("shot_id").agg(latest.alias("r")).select(
        "shot_id", "r.reply_id", "r.reply", "r.model", "r.replied_at"
    )


def _literal(reply: F.Column) -> F.Column:
    """Text from the '{' right after the first marker to the reply's last '}'."""
    start = F.instr(reply, P.STATE_MARKER) + F.lit(len(P.STATE_MARKER))
    last_brace = F.length(reply) - F.instr(F.reverse(reply), F.lit("}")) + 1
    has = (
        (F.instr(reply, P.STATE_MARKER) > 0)
        & (F.substring(reply, start, F.lit(1)) == "{")
        & (F.instr(F.reverse(reply), F.lit("}")) > 0)
        & (last_brace >= start)
    )
    text = F.substring(reply, start, last_brace - start + 1)
    return F.when(has, F.replace(text, F.lit("\n"), F.lit("")))


def _is_string_list(raw: F.Column) -> F.Column:
    arr = F.from_json(raw, "array<string>", JSON_OPTIONS)
    return arr.isNotNull() & (F.to_json(arr) == raw) & ~F.exists(arr, lambda x: x.isNull())


def _is_player_entry(raw: F.Column) -> F.Column:
    m = F.from_json(raw, "map<string,string>", JSON_OPTIONS)
    return (
        m.isNotNull()
        & (F.size(m) == 2)
        & (F.array_sort(F.map_keys(m)) == F.array(*[F.lit(k) for k in NESTED_KEYS]))
        & (F.to_json(m) == raw)
    )


def _last_per_player(rows: F.Column) -> F.Column:
    """One entry per name: the last, as when the literal is read into a dictionary."""
    later = lambda i: F.slice(rows, i + 2, F.size(rows))
    return F.filter(rows, lambda row, i: ~F.exists(later(i), lambda other: other["player"] == row["player"]))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and ``state``, an array of (player, stage, seat).

    ``replies`` needs ``reply_id, shot_id, reply``; identical stored-twice rows
    are dropped first.
    """
    df = replies.select("reply_id", "shot_id", "reply").distinct()
    df = df.withColumn("literal", _literal(F.col("reply")))
    # Read as a list of one object: text or a second object after the first makes it invalid or longer.
    objects = F.from_json(F.concat(F.lit("["), "literal", F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    df = df.withColumn("raw", F.when(F.size(objects) == 1, F.get(objects, F.lit(0))))
    keys = F.array_sort(F.map_keys("raw"))
    columnar = keys == F.array(*[F.lit(k) for k in COLUMNAR_KEYS])
    lists = {k: F.from_json(F.col("raw")[k], "array<string>", JSON_OPTIONS) for k in COLUMNAR_KEYS}
    lists_ok = _is_string_list(F.col("raw")["player"]) & _is_string_list(F.col("raw")["stage"]) & _is_string_list(
        F.col("raw")["seat"]
    )
    ragged = (F.size(lists["player"]) != F.size(lists["stage"])) | (F.size(lists["player"]) != F.size(lists["seat"]))
    nested_ok = F.forall(F.map_values("raw"), _is_player_entry)
    reason = (
        F.when(F.col("reply").isNull(), F.lit("null_reply"))
        .when(F.col("literal").isNull(), F.lit("no_literal"))
        .when(F.col("raw").isNull(), F.lit("bad_literal"))
        .when(columnar & ~lists_ok, F.lit("bad_literal"))
        .when(columnar & ragged, F.lit("ragged"))
        .when(~columnar & ~nested_ok, F.lit("bad_literal"))
    )
    columnar_rows = F.arrays_zip(
        lists["player"].alias("player"), lists["stage"].alias("stage"), lists["seat"].alias("seat")
    )
    nested_rows = F.transform(
        F.map_entries(F.transform_values("raw", lambda k, v: F.from_json(v, "map<string,string>", JSON_OPTIONS))),
        lambda e: F.struct(
            e["key"].alias("player"),
            e["value"]["game_phase"].alias("stage"),
            e["value"]["table_position"].alias("seat"),
        ),
    )
    state = F.when(reason.isNull(), F.when(columnar, columnar_rows).otherwise(_last_per_player(nested_rows)))
    return df.select("reply_id", "shot_id", "reply", reason.alias("reason"), state.alias("state"))


def reply_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("reply_id", "shot_id", "reason")


def table_state(parsed: DataFrame, screenshots: DataFrame) -> DataFrame:
    """One row per opponent of every accepted reply; the screenshot's hero is left out."""
    rows = parsed.where(F.col("reason").isNull()).select("reply_id", "shot_id", F.inline("state"))
    heroes = screenshots.select("shot_id", "hero")
    joined = rows.join(heroes, "shot_id", "left")
    keep = F.col("hero").isNull() | (F.col("player") != F.col("hero")) | F.col("player").isNull()
    return joined.where(keep).select("reply_id", "shot_id", "player", "stage", "seat")


def opponent_street_stats(state: DataFrame, street_stats: DataFrame) -> DataFrame:
    """Street statistics of each opponent at the position and stage read from the table."""
    stats = street_stats.select(
        "player", "seat", "stage", "n_hands", "n_raises", "n_raises_won", "raises_per_hand", "per_raises_won"
    )
    return state.join(stats, ["player", "seat", "stage"], "inner").select(
        "reply_id", "shot_id", "player", "seat", "stage", "n_hands", "n_raises", "n_raises_won",
        "raises_per_hand", "per_raises_won",
    )


def opponent_depth_stats(state: DataFrame, depth_stats: DataFrame) -> DataFrame:
    """Depth statistics of each opponent at the position read, one row per last street."""
    stats = depth_stats.select("player", "seat", "max_stage", "stage_reached", "hands_won", "n_raises")
    return (
        state.withColumnRenamed("stage", "state_stage")
        .join(stats, ["player", "seat"], "inner")
        .select(
            "reply_id", "shot_id", "player", "seat", "state_stage", "max_stage", "stage_reached", "hands_won",
            "n_raises",
        )
    )


def opponent_lookup(state: DataFrame, depth_stats: DataFrame, street_stats: DataFrame) -> DataFrame:
    """Depth statistics of each opponent at the position read, with the street statistics of the stage read.

    Opponents without history drop out; street figures are NULL when the player never got to that stage there.
    """
    depth = depth_stats.select(
        "player", "seat", "max_stage", "stage_reached", "hands_won", "hands_lost", "hands_null", "n_raises"
    )
    street = street_stats.select(
        "player", "seat", "stage", F.col("n_hands").alias("street_hands"), F.col("n_raises").alias("street_raises"),
        "raises_per_hand", "per_raises_won",
    )
    found = state.join(depth, ["player", "seat"]).join(street, ["player", "seat", "stage"], "left")
    return found.select(
        "reply_id", "shot_id", "player", "seat", "stage", "max_stage", "stage_reached", "hands_won", "hands_lost",
        "hands_null", "n_raises", "street_hands", "street_raises", "raises_per_hand", "per_raises_won",
    )


def advice_inputs(state: DataFrame, screenshots: DataFrame, depth_stats: DataFrame) -> DataFrame:
    """Per opponent: hero, stage, seat, play faced and summed history counts (0 without history)."""
    history = depth_stats.groupBy("player", "seat").agg(
        F.sum("stage_reached").alias("n_plays"), F.sum("n_raises").alias("n_raises"), F.sum("hands_won").alias("n_wins")
    )
    shots = screenshots.select("shot_id", F.col("hero").alias("user_poker_name"), F.col("facing_play").alias("play"))
    out = state.join(shots, "shot_id", "left").join(history, ["player", "seat"], "left")
    return out.select(
        "reply_id",
        "shot_id",
        "user_poker_name",
        "player",
        "stage",
        "seat",
        "play",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_plays", "n_raises", "n_wins"]],
    )


def prose(reply: F.Column) -> F.Column:
    """Reply text before its last table-state marker."""
    pos = F.length(reply) - F.instr(F.reverse(reply), F.reverse(F.lit(P.STATE_MARKER))) - len(P.STATE_MARKER) + 2
    return F.when(F.instr(reply, P.STATE_MARKER) > 0, F.substring(reply, F.lit(1), pos - 1))
