"""Jobs for after play: ratings, betting patterns, a user's own hands, and how well screenshots were read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import inference as I
from railbird.operators import equity, lines, own_hands, ratings, readings
from railbird.operators import replies as RP
from railbird.plans import advice, histories
from railbird.session import path_exists
from railbird.sources.tables import read_table, save_once, write_table


def saved_results(spark: SparkSession, base: str) -> DataFrame:
    """What players won or lost in each hand, saved first, as these jobs read it several times."""
    return save_once(histories.hand_results(spark, base), "results")


def player_ratings(spark: SparkSession, base: str) -> DataFrame:
    return ratings.player_ratings(saved_results(spark, base))


def betting_lines(spark: SparkSession, base: str) -> DataFrame:
    return lines.common_patterns(lines.player_lines(histories.hand_results(spark, base), histories.actions(spark, base)))


def own_hands_of(spark: SparkSession, base: str) -> DataFrame:
    return own_hands.own_hands(histories.hand_results(spark, base), histories.split_hands(spark, base))


def starting_hand_results(spark: SparkSession, base: str) -> DataFrame:
    return own_hands.starting_hand_results(own_hands_of(spark, base), histories.seat_positions(spark, base))


def hand_equity(spark: SparkSession, base: str) -> DataFrame:
    return equity.hand_equity(histories.history_files(spark, base))


def review_hands(spark: SparkSession, own: DataFrame, model_factory: I.ModelFactory, out: str) -> DataFrame:
    """Ask the model about every hand in ``own``; returns ``(hand_id, player, request, reply)``.

    Replies are saved under ``out/replies`` before they are used.  A further run asks only about hands without a saved
    reply.  Hands whose call failed in this run are listed under ``out/failed``; their reply is NULL.  The requests are
    saved first, so ``own`` is computed once.
    """
    requests = save_once(own_hands.review_requests(own), "requests")
    replies, key = f"{out}/replies", ["hand_id", "player"]
    left = requests.join(spark.read.parquet(replies).select(*key), key, "left_anti") if path_exists(spark, replies) else requests
    answered = I.batch_infer(left, model_factory)
    answered.where(F.col("reply").isNotNull()).select(*key, "reply").write.mode("append").parquet(replies)
    write_table(requests.join(spark.read.parquet(replies).select(*key), key, "left_anti"), f"{out}/failed")
    return requests.join(spark.read.parquet(replies), key, "left")


def check_readings(spark: SparkSession, base: str) -> DataFrame:
    replies = read_table(spark, base, "table_replies")
    parsed = RP.parse_replies(replies)
    state = RP.table_state(parsed, read_table(spark, base, "screenshots"))
    shots, seats = histories.screenshot_hands(spark, base), histories.seat_positions(spark, base)
    return readings.check_readings(replies, RP.reply_rejects(parsed), state, shots, seats)


def opponent_examples(spark: SparkSession, base: str) -> DataFrame:
    """Only the hands of opponents on screenshots are looked at, and their actions are saved first.

    The results of all hands serve both the opponents and the heroes of the screenshots.
    """
    state = advice.extract_table_state(spark, base)
    opponents = state.select("player").distinct()
    results, shots = saved_results(spark, base), read_table(spark, base, "screenshots")
    columns = ["path", "hand_idx", "line_no", "sub", "player", "seat", "stage", "action"]
    actions = save_once(histories.actions(spark, base).join(opponents, "player", "left_semi").select(*columns), "actions")
    return readings.opponent_examples(
        state, shots, histories.hands_on_screenshots(shots, results), results.join(opponents, "player", "left_semi"), actions
    )
