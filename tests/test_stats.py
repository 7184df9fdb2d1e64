import re

from pyspark.sql import functions as F

from railbird.operators import hands as H
from railbird.operators import stats as S
from railbird.schemas import ACTIONS
from railbird.sources.tables import read_table
from hands_fixtures import EDGES, GOLDEN, files

DEPTH = ["player", "max_stage", "seat", "stage_reached", "hands_won", "hands_lost", "hands_null", "hands_folds",
         "n_checks", "n_calls", "n_bets", "n_raises"]


def depth_rows(spark, text):
    actions = H.action_table(files(spark, ("a.txt", text)))
    df = S.stages_reached(S.player_hand_facts(actions))
    return sorted(tuple(r) for r in df.select(*DEPTH).fillna("~").collect())


def test_golden_depth_statistics(spark):
    assert depth_rows(spark, GOLDEN) == sorted([
        ("oda", "preflop", "BB", 1, 0, 1, 0, 1, 0, 0, 0, 0),
        ("pim", "turn", "UTG", 1, 0, 1, 0, 1, 1, 1, 1, 1),
        ("rex", "turn", "BTN", 1, 1, 0, 0, 0, 0, 1, 1, 1),
        ("sol", "preflop", "SB", 1, 0, 1, 0, 1, 0, 0, 0, 0),
    ])


def test_edge_depth_statistics(spark):
    assert depth_rows(spark, EDGES) == sorted([
        ("ann", "flop", "SB", 1, 1, 0, 0, 0, 0, 1, 1, 0),
        ("ghost", "preflop", "~", 1, 0, 0, 0, 0, 0, 1, 0, 0),
        ("x: y", "flop", "UTG", 1, 0, 1, 0, 0, 0, 0, 0, 2),
        ("~", "~", "~", 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ])


def test_golden_street_statistics(spark):
    bs = S.by_stage(H.action_table(files(spark, ("a.txt", GOLDEN))))
    assert bs.count() == 9
    raised = {(r.player, r.stage): (r.raises_per_hand, r.per_raises_won) for r in bs.where("n_raises > 0").collect()}
    assert raised == {("pim", "preflop"): (1.0, 0.0), ("rex", "flop"): (1.0, 1.0)}
    assert bs.where("n_raises = 0 and (raises_per_hand <> 0 or per_raises_won is not null)").count() == 0
    assert S.by_stage(H.action_table(files(spark, ("b.txt", EDGES)))).count() == 7


def test_duplicate_hand_doubles_actions_not_hands(spark):
    one = S.by_stage(H.action_table(files(spark, ("a.txt", GOLDEN))))
    two = S.by_stage(H.action_table(files(spark, ("a.txt", GOLDEN), ("b.txt", GOLDEN))))
    a = {(r.player, r.stage): (r.n_hands, r.n_checks) for r in one.collect()}
    b = {(r.player, r.stage): (r.n_hands, r.n_checks) for r in two.collect()}
    assert a.keys() == b.keys()
    assert all(b[k] == (a[k][0], 2 * a[k][1]) for k in a)


def _joined_facts(actions):
    """The player-hand facts as four separate reductions joined on (player, hand_id)."""
    j = (
        S.hand_activity(actions)
        .join(S.hand_investment(actions), ["player", "hand_id"], "left")
        .join(S.hand_seats(actions), ["player", "hand_id"], "left")
        .join(S.hand_winnings(actions), ["player", "hand_id"], "left")
    )
    return S._with_outcome(j)


def test_fused_facts_equal_joined_facts(spark, data_dir):
    f = read_table(spark, f"{data_dir}/sf0.01", "hand_files").select("path", "text")
    actions = H.action_table(f).cache()
    cols = ["player", "hand_id", "chips_inicial", "max_stage", "n_folds", "n_checks", "n_calls", "n_bets",
            "n_raises", "hand_invest", "seat", "chips_won", "lose_hand", "win_hand", "no_win_lose_hand"]
    fused = S.player_hand_facts(actions).select(*cols)
    joined = _joined_facts(actions).select(*cols)
    assert fused.count() == joined.count()
    assert fused.exceptAll(joined).count() == 0


def test_by_stage_equals_row_level_definition(spark, data_dir):
    f = read_table(spark, f"{data_dir}/sf0.01", "hand_files").select("path", "text")
    actions = H.action_table(f).cache()
    marked = S.actions_with_hand_won(actions)
    direct = marked.groupBy("player", "seat", "stage").agg(
        F.count_distinct("hand_id").alias("n_hands"),
        F.sum("raise").alias("n_raises"),
        F.coalesce(F.sum("raises_won"), F.lit(0)).cast("long").alias("n_raises_won"),
        F.sum("check").alias("n_checks"),
        F.coalesce(F.sum("checks_won"), F.lit(0)).cast("long").alias("n_checks_won"),
    )
    ours = S.by_stage(actions).select(*direct.columns)
    assert ours.count() == direct.count()
    assert ours.exceptAll(direct).count() == 0


def test_properties_on_stored_histories(spark, data_dir):
    f = read_table(spark, f"{data_dir}/sf0.01", "hand_files").select("path", "text")
    actions = H.action_table(f).cache()
    bs = S.by_stage(actions)
    for c in ["check", "call", "bet", "raise"]:
        assert bs.where(F.col(f"n_{c}s_won") > F.col(f"n_{c}s")).count() == 0
    # Outcomes partition the hands of seated players whose hand ids occur once.
    once = actions.groupBy("hand_id").agg(F.count_distinct("path", "hand_idx").alias("k")).where("k = 1")
    facts = S.player_hand_facts(actions.join(once, "hand_id", "left_semi")).where(F.col("seat").isNotNull())
    sr = S.stages_reached(facts)
    assert sr.where(F.col("hands_won") + F.col("hands_lost") + F.col("hands_null") != F.col("stage_reached")).count() == 0


def test_statistics_plan_shuffles_action_rows_once(spark):
    actions = H.action_table(files(spark, ("a.txt", GOLDEN)))
    plan = S.by_stage(actions)._jdf.queryExecution().executedPlan().toString()
    # One exchange by (player, hand_id) and one for the final roll-up.
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_more_action_rows_are_grouped_in_more_partitions(spark):
    def partitions(n):
        actions = spark.range(n).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in ACTIONS.fields])  # planned, never run
        plan = S.player_hand_stage(actions)._jdf.queryExecution().executedPlan().toString()
        return [int(p) for p in re.findall(r"hashpartitioning\(player\S+, hand_id\S+, (\d+)\)", plan)]

    assert partitions(10) == [8]
    (some,), (more,) = partitions(10**9), partitions(10**10)
    assert some > 1000 and 9 < more / some < 11


def test_equal_winnings_rank_by_name(spark):
    # Made-up winnings: both players won 0.60, in parts whose sums differ as doubles.
    rows = [("b", "1", 0.1), ("b", "2", 0.2), ("b", "3", 0.3), ("a", "4", 0.3), ("a", "5", 0.3), ("c", "6", 0.0)]
    top = S.top_winners(spark.createDataFrame(rows, "player string, hand_id string, chips_won double"))
    assert [tuple(r) for r in top.collect()] == [(1, "a", 0.6, 2), (2, "b", 0.6, 3), (3, "c", 0.0, 0)]
