"""The statistics job: saved action table to the depth and street statistics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbird.operators import stats as S
from railbird.plans.ingest import ingest_to_scratch
from railbird.schemas import BY_STAGE, STAGES_REACHED
from railbird.session import checkpoint_root, scratch_path
from railbird.sources.tables import read_actions, read_table, spread, write_table


def write_player_statistics(spark: SparkSession, actions_path: str, stages_path: str, by_stage_path: str) -> None:
    """Read the action table with its schema and write both statistics tables.

    The (player, hand_id, seat, stage) fact table is the only place the action
    rows are shuffled.  Per-hand values are added on its partitioning, then it
    is checkpointed to the shared checkpoint folder: both outputs are roll-ups
    of it with one small shuffle each, and a lost executor does not send the
    job back to the scan.
    """
    checkpoint_root(spark)
    marked = S.mark_hands(S.player_hand_stage(read_actions(spark, actions_path))).checkpoint()
    stages = S.stages_reached(S.player_hand_facts_from(marked))
    write_table(stages.select(*STAGES_REACHED.fieldNames()), stages_path)
    write_table(S.by_stage_from(marked).select(*BY_STAGE.fieldNames()), by_stage_path)


def save_statistics(spark: SparkSession, base: str) -> tuple[str, str]:
    """Ingest the stored history files and run the statistics job; returns where the two tables lie."""
    paths = ingest_to_scratch(spark, spread(read_table(spark, base, "hand_files")), "ingest")
    out = scratch_path(spark, "statistics")
    saved = f"{out}/stages_reached", f"{out}/by_stage"
    write_player_statistics(spark, paths.actions, *saved)
    return saved


def player_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the history files, run the statistics job, return the street statistics."""
    return spark.read.schema(BY_STAGE).parquet(save_statistics(spark, base)[1])
