"""Reports over two hands whose figures are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from hands_fixtures import EDGES, GOLDEN, files
from railbird.operators import hands as H
from railbird.operators import replies as RP
from railbird.operators import reports as R
from railbird.operators import stats as S


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def actions(spark):
    return H.action_table(files(spark, ("a", GOLDEN), ("c", EDGES))).cache()


@pytest.fixture(scope="module")
def facts(actions):
    return S.player_hand_facts(actions).cache()


def test_file_and_hand_reports(spark):
    stored = files(spark, ("a", GOLDEN + "\n\n\nnot a hand"), ("b", GOLDEN), ("c", EDGES), ("d", ""))
    assert rows(R.hand_summaries(stored).where("path <> 'b'").drop("stakes_sb", "stakes_bb")) == {
        ("a", 0, "00000000777", "Juniper", 4, 13, 3.50, "showdown", 1, 3.05),
        ("c", 0, "00000000102", "Alpha", 2, 10, 3.50, "showdown", 3, 4.20)}
    assert rows(R.duplicate_hands(stored)) == {("00000000777", 2, 2, True)}
    assert rows(R.file_ingest_report(stored.withColumn("length", F.lit(7)))) == {
        ("a", 7, 2, 1, 1, 13), ("b", 7, 1, 1, 0, 13), ("c", 7, 1, 1, 0, 10), ("d", 7, 0, 0, 0, 0)}
    assert rows(H.unseated_actors(stored)) == {("c", 0, "ghost", "00000000102", 1, 1)}


def test_totals_per_player_position_and_table(actions, facts):
    totals = rows(S.player_totals(facts))
    assert {("ann", 1, 1, 0, 0, 0, 0, 1, 1, 0, 3.10), ("rex", 1, 1, 0, 0, 0, 0, 1, 1, 1, 3.05),
            ("pim", 1, 0, 1, 0, 1, 1, 1, 1, 1, 0.0), ("x: y", 1, 0, 1, 0, 0, 0, 0, 0, 2, 0.0)} <= totals
    assert len(totals) == 7
    assert rows(S.position_totals(facts)) == {
        ("BTN", 1, 1, 0, 0, 1, 1.0), ("SB", 2, 1, 1, 0, 0, 0.5), ("BB", 1, 0, 1, 0, 0, 0.0),
        ("UTG", 2, 0, 2, 0, 3, 0.0), (None, 2, 0, 0, 0, 0, 0.0)}
    assert rows(S.table_activity(actions)) == {("Juniper", 1, 4, 3.05), ("Alpha", 1, 3, 4.20)}
    assert rows(S.top_winners(S.hand_winnings(actions))) >= {(1, "ann", 3.10, 1), (2, "rex", 3.05, 1)}


def test_money_is_exact(spark):
    df = spark.createDataFrame([("ann", "1", 1.84, 1.83)], "player string, hand_id string, chips_inicial double, chips double")
    assert S.hand_investment(df).first().hand_invest == 0.01


def test_reach_raise_rates_and_preview(actions, facts):
    assert rows(S.street_reach_by_position(facts)) == {
        ("BTN", 1, 1.0, 1.0, 0.0), ("SB", 2, 0.5, 0.0, 0.0), ("BB", 1, 0.0, 0.0, 0.0), ("UTG", 2, 1.0, 0.5, 0.0)}
    streets = S.by_stage(actions)
    rates = rows(S.raise_rate_by_position(streets))
    assert {("UTG", "preflop", 2, 2, 0, 1.0, 0.0), ("BTN", "flop", 1, 1, 1, 1.0, 1.0), ("BB", "preflop", 1, 0, 0, 0.0, None)} <= rates
    first = [tuple(r) for r in S.preview(streets, ["player", "seat", "stage"], ["n_hands"], 2).collect()]
    assert first == [(None, None, "showdown", 1, streets.count()), ("ann", "SB", "flop", 1, streets.count())]


def test_approximate_answers_are_exact_on_few_hands(spark, actions):
    keys = ["player", "seat", "stage"]
    assert rows(S.approx_hands_per_player(actions)) == rows(S.by_stage(actions).select(*keys, "n_hands"))
    assert rows(S.pot_quantiles_by_street(actions)) == {
        ("preflop", 2, 0.16, 0.65), ("flop", 2, 2.0, 3.5), ("turn", 1, 3.5, 3.5)}
    stored = files(spark, ("a", GOLDEN), ("c", EDGES))
    assert ("0.01", "0.02", 2, 4.5, 5.0, 5.0) in rows(S.stack_quantiles_by_stakes(H.seats_with_stakes(stored)))
    assert rows(S.approx_distinct_opponents(H.seat_roster(stored))) == {
        ("ann", 1), ("x: y", 1), ("oda", 3), ("pim", 3), ("rex", 3), ("sol", 3)}


def test_opponent_statistics_and_advice_inputs(spark, actions, facts):
    state = spark.createDataFrame(
        [(1, 5, "pim", "flop", "UTG"), (1, 5, "rex", "flop", "SB"), (2, 6, "rex", "flop", "BTN")],
        "reply_id long, shot_id long, player string, stage string, seat string")
    depth = S.stages_reached(facts)
    assert rows(RP.opponent_street_stats(state, S.by_stage(actions))) == {
        (1, 5, "pim", "UTG", "flop", 1, 0, 0, 0.0, None), (2, 6, "rex", "BTN", "flop", 1, 1, 1, 1.0, 1.0)}
    assert rows(RP.opponent_depth_stats(state, depth)) == {
        (1, 5, "pim", "UTG", "flop", "turn", 1, 0, 1), (2, 6, "rex", "BTN", "flop", "turn", 1, 1, 1)}
    shots = spark.createDataFrame([(5, "me", "call"), (6, None, "bet")], "shot_id long, hero string, facing_play string")
    assert rows(RP.advice_inputs(state, shots, depth)) == {
        (1, 5, "me", "pim", "flop", "UTG", "call", 1, 1, 0), (1, 5, "me", "rex", "flop", "SB", "call", 0, 0, 0),
        (2, 6, None, "rex", "flop", "BTN", "bet", 1, 1, 1)}
