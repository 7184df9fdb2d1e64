"""Advice jobs: screenshots, model replies, table state and opponent statistics.

Functions of ``(spark, base)`` read the stored tables; the jobs that call a
model take a model factory from the caller (see
:mod:`railbird.operators.inference`) and save every model output before it is
used again, so a retried task never feeds two different answers downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import inference as I
from railbird.operators import replies as RP
from railbird.operators import stats as S
from railbird.plans import histories, statistics
from railbird.schemas import BY_STAGE, STAGES_REACHED
from railbird.sources.tables import read_table, write_table


def screenshots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "screenshots")


def read_screenshots(spark: SparkSession, base: str) -> DataFrame:
    return I.png_screenshots(screenshots(spark, base)).select("shot_id", "path", "content")


def build_requests(spark: SparkSession, base: str) -> DataFrame:
    return I.build_requests(screenshots(spark, base), read_table(spark, base, "prompt_templates"))


def latest_replies(spark: SparkSession, base: str) -> DataFrame:
    return RP.latest_replies(read_table(spark, base, "table_replies"))


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return RP.parse_replies(read_table(spark, base, "table_replies"))


def reply_rejects(spark: SparkSession, base: str) -> DataFrame:
    return RP.reply_rejects(_parsed(spark, base))


def extract_table_state(spark: SparkSession, base: str) -> DataFrame:
    return RP.table_state(_parsed(spark, base), screenshots(spark, base))


def _actions_of_opponents(spark: SparkSession, base: str, state: DataFrame) -> DataFrame:
    """Only the rows of players in ``state``: statistics need no others of them, so the rest is never shuffled."""
    return histories.actions(spark, base).join(state.select("player").distinct(), "player", "left_semi")


def _depth_stats(spark: SparkSession, base: str, state: DataFrame) -> DataFrame:
    return S.stages_reached(S.player_hand_facts(_actions_of_opponents(spark, base, state)))


def opponent_street_stats(spark: SparkSession, base: str) -> DataFrame:
    state = extract_table_state(spark, base)
    return RP.opponent_street_stats(state, S.by_stage(_actions_of_opponents(spark, base, state)))


def opponent_depth_stats(spark: SparkSession, base: str) -> DataFrame:
    state = extract_table_state(spark, base)
    return RP.opponent_depth_stats(state, _depth_stats(spark, base, state))


def advice_inputs(spark: SparkSession, base: str) -> DataFrame:
    state = extract_table_state(spark, base)
    return RP.advice_inputs(state, screenshots(spark, base), _depth_stats(spark, base, state))


def look_up_opponents(spark: SparkSession, state: DataFrame, stages_path: str, by_stage_path: str) -> DataFrame:
    """Find opponents in the two statistics tables a statistics job saved; no history file is read."""
    return RP.opponent_lookup(
        state,
        spark.read.schema(STAGES_REACHED).parquet(stages_path),
        spark.read.schema(BY_STAGE).parquet(by_stage_path),
    )


def opponent_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Save the statistics of the stored histories, then look up the opponents on the screenshots in them."""
    stages_path, by_stage_path = statistics.save_statistics(spark, base)
    return look_up_opponents(spark, extract_table_state(spark, base), stages_path, by_stage_path)


# ------------------------------------------------------------- model jobs


def template_text(templates: DataFrame, name: str) -> str:
    """The text of one named template from the small prompt lookup table."""
    row = templates.where(F.col("name") == name).select("body").first()
    if row is None:
        raise KeyError(f"no prompt template named {name!r}")
    return row["body"]


def describe_screenshots(
    spark: SparkSession,
    shots: DataFrame,
    templates: DataFrame,
    model_factory: I.ModelFactory,
    out_path: str,
) -> DataFrame:
    """Describe every png screenshot with a hero; save ``(shot_id, path, reply)`` and read it back."""
    requests = I.build_requests(shots, templates)
    replies = I.batch_infer(requests, model_factory).join(shots.select("shot_id", "path"), "shot_id")
    write_table(replies.select("shot_id", "path", "reply"), out_path)
    return spark.read.parquet(out_path)


def advise_opponents(
    spark: SparkSession,
    shots: DataFrame,
    templates: DataFrame,
    depth_stats: DataFrame,
    model_factory: I.ModelFactory,
    out_root: str,
) -> DataFrame:
    """The whole advice job: describe, parse the table state, look up history, advise.

    Replies and advice are each saved before use.  Returns the saved advice.
    """
    described = describe_screenshots(spark, shots, templates, model_factory, f"{out_root}/replies")
    replies = described.select(F.col("shot_id").alias("reply_id"), "shot_id", "reply")
    state = RP.table_state(RP.parse_replies(replies), shots)
    inputs = RP.advice_inputs(state, shots, depth_stats)
    advice = I.advise(inputs, replies, template_text(templates, "advise_move"), model_factory)
    write_table(advice, f"{out_root}/advice")
    return spark.read.parquet(f"{out_root}/advice")


# Expected results as SQL (DuckDB, tables registered as views under their names), for checks.

READ_SCREENSHOTS_SQL = """
SELECT shot_id, path, content FROM screenshots
WHERE string_split(path, '/')[-1] LIKE '%.%' AND string_split(string_split(path, '/')[-1], '.')[-1] = 'png'
"""

LATEST_REPLIES_SQL = """
SELECT shot_id, reply_id, reply, model, replied_at
FROM (SELECT DISTINCT * FROM table_replies)
QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY replied_at DESC, reply_id DESC) = 1
"""
