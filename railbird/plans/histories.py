"""History jobs over a folder of stored tables.

Each function takes the session and the folder holding the stored tables and
returns a DataFrame; the history files are read from ``hand_files``.  Jobs
that write do so under a fresh folder inside the shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import forecast as FC
from railbird.operators import hands as H
from railbird.operators import reports as R
from railbird.operators import results as RS
from railbird.operators import stats as S
from railbird.operators.manifest import diff_manifest as _diff
from railbird.plans.ingest import ingest_to_scratch, listing_of
from railbird.session import checkpoint_root, scratch_path
from railbird.sources.tables import read_actions, read_table, save_once, spread, write_table


def history_files(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "hand_files").select("path", "text"))


def actions(spark: SparkSession, base: str) -> DataFrame:
    """The action table parsed on the fly (no write)."""
    return H.action_table(history_files(spark, base))


# ------------------------------------------------------------- parsing steps


def read_histories(spark: SparkSession, base: str) -> DataFrame:
    return H.read_histories(history_files(spark, base))


def split_hands(spark: SparkSession, base: str) -> DataFrame:
    return H.split_hands(H.read_histories(history_files(spark, base)))


def hand_lines(spark: SparkSession, base: str) -> DataFrame:
    return H.hand_lines(history_files(spark, base))


def hand_headers(spark: SparkSession, base: str) -> DataFrame:
    return H.hand_headers(history_files(spark, base))


def hand_rejects(spark: SparkSession, base: str) -> DataFrame:
    return H.hand_rejects(history_files(spark, base))


def line_stages(spark: SparkSession, base: str) -> DataFrame:
    return H.line_stages(history_files(spark, base))


def seat_roster(spark: SparkSession, base: str) -> DataFrame:
    return H.seat_roster(history_files(spark, base))


def seat_positions(spark: SparkSession, base: str) -> DataFrame:
    return H.seat_positions(history_files(spark, base))


def action_rows(spark: SparkSession, base: str) -> DataFrame:
    return H.action_rows(history_files(spark, base))


def payout_rows(spark: SparkSession, base: str) -> DataFrame:
    return H.payout_rows(history_files(spark, base))


def hand_events(spark: SparkSession, base: str) -> DataFrame:
    return H.hand_events(history_files(spark, base))


def roster_lookup(spark: SparkSession, base: str) -> DataFrame:
    return H.roster_lookup(history_files(spark, base))


def sequence_numbers(spark: SparkSession, base: str) -> DataFrame:
    return H.sequence_numbers(history_files(spark, base))


def running_pot(spark: SparkSession, base: str) -> DataFrame:
    return H.running_pot(history_files(spark, base))


def running_stacks(spark: SparkSession, base: str) -> DataFrame:
    return H.running_stacks(history_files(spark, base))


def unseated_actors(spark: SparkSession, base: str) -> DataFrame:
    return H.unseated_actors(history_files(spark, base))


def ingest_hand_histories(spark: SparkSession, base: str) -> DataFrame:
    """Write the action table and its quarantine table, return the action table."""
    paths = ingest_to_scratch(spark, spread(read_table(spark, base, "hand_files")), "ingest")
    return read_actions(spark, paths.actions)


def diff_manifest(spark: SparkSession, base: str) -> DataFrame:
    listing = listing_of(read_table(spark, base, "hand_files"))
    return _diff(listing, read_table(spark, base, "file_manifest"))


# ------------------------------------------------------------------- reports


def hand_summaries(spark: SparkSession, base: str) -> DataFrame:
    return R.hand_summaries(history_files(spark, base))


def file_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    return R.file_ingest_report(spread(read_table(spark, base, "hand_files").select("path", "text", "length")))


def duplicate_hands(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_hands(history_files(spark, base))


def write_hand_replay(files: DataFrame, path: str) -> None:
    """Save the replay table, with a Bloom filter of the hand ids of each row group for lookups."""
    replay = H.hand_replay(files).write.mode("overwrite").option("parquet.bloom.filter.enabled#hand_id", "true")
    replay.parquet(path)


def find_hand(spark: SparkSession, path: str, hand_id: str) -> DataFrame:
    """All occurrences of one hand from a saved replay table; no history file is read."""
    return spark.read.parquet(path).where(F.col("hand_id") == hand_id)


def hand_replay(spark: SparkSession, base: str) -> DataFrame:
    path = scratch_path(spark, "replay")
    write_hand_replay(history_files(spark, base), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------- results


def hand_results(spark: SparkSession, base: str) -> DataFrame:
    return RS.hand_results(history_files(spark, base))


def player_sessions(spark: SparkSession, base: str) -> DataFrame:
    return RS.player_sessions(hand_results(spark, base))


def hands_on_screenshots(shots: DataFrame, results: DataFrame) -> DataFrame:
    """Match screenshots with hands; only the results of players who took screenshots are saved and compared."""
    heroes = shots.select(F.col("hero").alias("player")).distinct()
    return RS.screenshot_hands(shots, save_once(results.join(heroes, "player", "left_semi"), "hero-results"))


def screenshot_hands(spark: SparkSession, base: str) -> DataFrame:
    return hands_on_screenshots(read_table(spark, base, "screenshots"), hand_results(spark, base))


# ---------------------------------------------------------------- statistics


def action_features(spark: SparkSession, base: str) -> DataFrame:
    return S.action_features(actions(spark, base)).select(
        "path", "hand_idx", "line_no", "sub", "stage_aux", *S.FLAGS
    )


def actions_with_hand_won(spark: SparkSession, base: str) -> DataFrame:
    return S.actions_with_hand_won(actions(spark, base)).select(
        "path", "hand_idx", "line_no", "sub", "hand_won", *[f"{f}s_won" for f in S.WON_FLAGS]
    )


def hand_activity(spark: SparkSession, base: str) -> DataFrame:
    return S.hand_activity(actions(spark, base))


def hand_investment(spark: SparkSession, base: str) -> DataFrame:
    return S.hand_investment(actions(spark, base))


def hand_winnings(spark: SparkSession, base: str) -> DataFrame:
    return S.hand_winnings(actions(spark, base))


def hand_seats(spark: SparkSession, base: str) -> DataFrame:
    return S.hand_seats(actions(spark, base))


FACT_COLUMNS = [
    "player", "hand_id", "chips_inicial", "max_stage_aux", "max_stage", "n_folds", "n_checks", "n_calls",
    "n_bets", "n_raises", "hand_invest", "seat", "chips_won", "lose_hand", "win_hand", "no_win_lose_hand",
]


def player_hand_facts(spark: SparkSession, base: str) -> DataFrame:
    return S.player_hand_facts(actions(spark, base)).select(*FACT_COLUMNS)


def stages_reached(spark: SparkSession, base: str) -> DataFrame:
    return S.stages_reached(S.player_hand_facts(actions(spark, base)))


def by_stage(spark: SparkSession, base: str) -> DataFrame:
    return S.by_stage(actions(spark, base))


def player_totals(spark: SparkSession, base: str) -> DataFrame:
    return S.player_totals(S.player_hand_facts(actions(spark, base)))


def position_totals(spark: SparkSession, base: str) -> DataFrame:
    return S.position_totals(S.player_hand_facts(actions(spark, base)))


def street_reach_by_position(spark: SparkSession, base: str) -> DataFrame:
    return S.street_reach_by_position(S.player_hand_facts(actions(spark, base)))


def raise_rate_by_position(spark: SparkSession, base: str) -> DataFrame:
    return S.raise_rate_by_position(S.by_stage(actions(spark, base)))


def player_position_profile(spark: SparkSession, base: str) -> DataFrame:
    return S.player_position_profile(actions(spark, base))


def shown_ranges(spark: SparkSession, base: str) -> DataFrame:
    return S.shown_ranges(actions(spark, base))


def predict_actions(spark: SparkSession, base: str) -> DataFrame:
    """Learn from the first four fifths of all hands, save what was learned, and forecast the decisions of the rest."""
    checkpoint_root(spark)
    made = FC.decisions(actions(spark, base)).checkpoint()
    past, later = FC.split_by_time(made, FC.last_learning_hand(made))
    learned = scratch_path(spark, "learned-actions")
    write_table(FC.learn_actions(past), learned)
    shares = [f"p_{flag}" for flag in S.FLAGS]
    return FC.forecast(later, spark.read.parquet(learned)).select(
        *FC.DECISION_KEY, "hand_id", "player", "stage", "actual", *shares
    )


def table_activity(spark: SparkSession, base: str) -> DataFrame:
    return S.table_activity(actions(spark, base))


def top_winners(spark: SparkSession, base: str) -> DataFrame:
    return S.top_winners(S.hand_winnings(actions(spark, base)))


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.preview(S.by_stage(actions(spark, base)), ["player", "seat", "stage"], ["n_hands", "n_raises"])


def approx_hands_per_player(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_hands_per_player(actions(spark, base))


def pot_quantiles_by_street(spark: SparkSession, base: str) -> DataFrame:
    return S.pot_quantiles_by_street(actions(spark, base))


def stack_quantiles_by_stakes(spark: SparkSession, base: str) -> DataFrame:
    return S.stack_quantiles_by_stakes(H.seats_with_stakes(history_files(spark, base)))


def approx_distinct_opponents(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_opponents(H.seat_roster(history_files(spark, base)).select("path", "hand_idx", "name"))


# Expected results as SQL (DuckDB, tables registered as views under their names), for checks.

DIFF_MANIFEST_SQL = """
SELECT coalesce(c.path, m.path) AS path,
  CASE WHEN m.path IS NULL THEN 'new'
       WHEN c.path IS NULL THEN 'gone'
       WHEN c.length IS DISTINCT FROM m.length OR c.modification_time IS DISTINCT FROM m.modification_time
         THEN 'changed'
       ELSE 'same' END AS status,
  c.length, c.modification_time
FROM (SELECT path, length, modification_time FROM hand_files) c
FULL OUTER JOIN file_manifest m ON c.path = m.path
"""
