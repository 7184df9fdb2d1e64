import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hands_fixtures import EDGES, GOLDEN, files
from railbird.operators import forecast as FC
from railbird.operators import hands as H
from railbird.operators import results as RS
from railbird.operators import stats as S
from railbird.plans import histories

RESULTS = ("hand_id string, player string, path string, hand_idx long, table string, stakes_bb string, "
           "played_at timestamp, put_in double, returned double, collected double, net double")
START = dt.datetime(2024, 5, 1, 23, 40)


def result(player, minutes, net=0.0, table="T", hand=None):
    at = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return (hand or f"{player}{minutes}", player, "p", 0, table, "0.10", at, 0.0, 0.0, 0.0, net)


def test_results_follow_the_money_and_count_copies_once(spark):
    unfinished = GOLDEN[: GOLDEN.index("*** SUMMARY ***")]
    df = RS.hand_results(files(spark, ("a", unfinished), ("c", GOLDEN), ("b", GOLDEN), ("d", EDGES)))
    got = {(r.player, r.path): (r.put_in, r.returned, r.collected, r.net) for r in df.collect()}
    assert got == {
        ("sol", "b"): (0.05, 0.0, 0.0, -0.05),
        ("oda", "b"): (0.10, 0.0, 0.0, -0.10),
        ("pim", "b"): (1.50, 0.0, 0.0, -1.50),
        ("rex", "b"): (3.00, 1.50, 3.05, 1.55),
        ("ann", "d"): (2.06, 0.0, 4.10, 2.04),
        ("x: y", "d"): (3.56, 0.0, 0.0, -3.56),
    }
    assert {r.played_at for r in df.where("path = 'b'").collect()} == {dt.datetime(2024, 3, 9, 21, 15, 40)}
    assert df.columns == RS.RESULT_COLUMNS


def test_sessions_end_after_a_longer_pause_only(spark):
    rows = [result("ann", 0, 0.1), result("ann", 30, 0.2, "U"), result("ann", 61, -1.0), result("ann", 62, 0.7),
            result("bob", 5, 1.0), result("bob", None, 9.0)]
    got = RS.player_sessions(spark.createDataFrame(rows, RESULTS)).orderBy("player", "session_no").collect()
    assert [(r.player, r.session_no, r.n_hands, r.n_tables, r.net) for r in got] == [
        ("ann", 1, 2, 2, 0.3), ("ann", 2, 2, 1, -0.3), ("bob", 1, 1, 1, 1.0)]
    assert (got[0].started_at, got[0].ended_at) == (START, START + dt.timedelta(minutes=30))


@pytest.mark.parametrize("seed", [1, 2])
def test_screenshots_get_the_latest_hand_of_their_hero(spark, seed):
    rng = random.Random(seed)
    hands = [result(rng.choice("ab"), rng.choice([None, *range(0, 6000, 250)]), float(i), hand=f"{i:03}") for i in range(40)]
    shots = [(i, rng.choice(["a", "b", "c", None]), START + dt.timedelta(minutes=rng.randrange(-500, 9000, 125), seconds=rng.choice([0, 0.5])))
             for i in range(60)]
    found = RS.screenshot_hands(spark.createDataFrame(shots, "shot_id long, hero string, captured_at timestamp"), spark.createDataFrame(hands, RESULTS))
    got = {r.shot_id: (r.hand_id, r.seconds_after, r.net) for r in found.collect()}
    assert len(got) == found.count() == len(shots)
    for shot, hero, at in shots:
        best = max(((h[6], h[0], h[10]) for h in hands if h[1] == hero and h[6] and h[6] <= at), default=None)
        assert got[shot] == ((best[1], math.floor((at - best[0]).total_seconds()), best[2]) if best else (None,) * 3)


def test_replay_holds_every_action_row_and_finds_a_hand(spark, tmp_out):
    stored = files(spark, ("a", GOLDEN + "\n\n\n" + EDGES), ("b", GOLDEN), ("c", "no hand"))
    histories.write_hand_replay(stored, f"{tmp_out}/replay")
    replay = spark.read.parquet(f"{tmp_out}/replay")
    assert {(r.path, r.hand_idx, r.n_events) for r in replay.collect()} == {("a", 0, 13), ("a", 1, 10), ("b", 0, 13)}
    rows = replay.select("path", "hand_idx", F.inline("events"))
    table = H.action_table(stored).select(*rows.columns)
    assert rows.exceptAll(table).isEmpty() and table.exceptAll(rows).isEmpty()
    assert histories.find_hand(spark, f"{tmp_out}/replay", "00000000777").count() == 2


def test_position_profile_and_shown_ranges(spark):
    actions = H.action_table(files(spark, ("a", GOLDEN), ("b", GOLDEN), ("c", EDGES)))
    profile = {(r.player, r.seat): tuple(r)[2:] for r in S.player_position_profile(actions).collect()}
    assert profile == {
        ("sol", "SB"): (1, 0, 0, 0.0, 0.0), ("oda", "BB"): (1, 0, 0, 0.0, 0.0), ("pim", "UTG"): (1, 1, 1, 1.0, 1.0),
        ("rex", "BTN"): (1, 1, 0, 1.0, 0.0), ("ann", "SB"): (1, 1, 0, 1.0, 0.0), ("x: y", "UTG"): (1, 1, 1, 1.0, 1.0)}
    assert [tuple(r) for r in S.shown_ranges(actions).collect()] == [("ann", "SB", "QQ", 1, 0, 1)]
    hands = ["shows [9c Td] (high card)", "shows [As Ks]", "shows [As]", "mucks [As Ks]", "shows [2c 2d 2h]", None]
    df = spark.createDataFrame([(h,) for h in hands], "action string")
    assert [r[0] for r in df.select(S._combo(F.col("action"))).collect()] == ["T9o", "AKs", None, None, None, None]


def test_forecast_learns_from_early_hands_and_beats_street_shares(spark, data_dir):
    spark_actions = histories.actions(spark, f"{data_dir}/sf0.001")
    made = FC.decisions(spark_actions).cache()
    cut = FC.last_learning_hand(made)
    past, later = FC.split_by_time(made, cut)
    dates = {}
    for r in made.collect():
        dates[r.hand_id] = min(dates.get(r.hand_id, r.date_time), r.date_time)
    order = sorted((d, h) for h, d in dates.items())
    assert cut == order[len(order) * 4 // 5 - 1]
    assert {r.hand_id for r in past.select("hand_id").collect()} == {h for _, h in order[: len(order) * 4 // 5]}

    rows = FC.forecast(later, FC.learn_actions(past)).collect()
    assert len(rows) == later.count() > 0
    assert all(abs(sum(r[f"p_{f}"] for f in FC.FLAGS) - 1) < 1e-6 for r in rows)
    seen = {(r.stage, r.actual): r["count"] for r in past.groupBy("stage", "actual").count().collect()}
    of_street = {s: sum(n for (t, _), n in seen.items() if t == s) for s, _ in seen}
    loss = -sum(math.log(r[f"p_{r.actual}"]) for r in rows) / len(rows)
    plain = -sum(math.log((seen.get((r.stage, r.actual), 0) + 1) / (of_street.get(r.stage, 0) + 5)) for r in rows) / len(rows)
    assert loss <= 0.75 * plain


def test_forecast_without_hands(spark):
    made = FC.decisions(H.action_table(files(spark, ("a", ""))))
    past, later = FC.split_by_time(made, FC.last_learning_hand(made))
    assert FC.forecast(later, FC.learn_actions(past)).count() == 0
