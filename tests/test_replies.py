import datetime as dt

from railbird.operators import replies as RP

# Replies below are made up for the tests.
COLUMNAR = "Snapshot 1.\nplayer_info = {'player': ['p6', 'p11'], 'stage': ['preflop', 'preflop'], 'seat': ['HJ', 'BTN']}"
NESTED = ("Snapshot 1. Stacks: {p6=3}.\nplayer_info = {'p6': {'game_phase': 'preflop', 'table_position': 'HJ'}, "
          "'p11': {'table_position': 'BTN', 'game_phase': 'preflop'}}\nBye.")


def replies(spark, rows):
    return spark.createDataFrame(rows, "reply_id long, shot_id long, reply string")


def shots(spark, rows):
    return spark.createDataFrame(rows, "shot_id long, hero string")


def test_both_layouts_give_the_same_state(spark):
    parsed = RP.parse_replies(replies(spark, [(1, 1, COLUMNAR), (2, 1, NESTED)]))
    state = RP.table_state(parsed, shots(spark, [(1, None)]))
    by_reply = {}
    for r in state.collect():
        by_reply.setdefault(r.reply_id, set()).add((r.player, r.stage, r.seat))
    assert by_reply[1] == by_reply[2] == {("p6", "preflop", "HJ"), ("p11", "preflop", "BTN")}


def test_rejects_with_reasons(spark):
    rows = [
        (1, 1, None),
        (2, 1, "no literal here"),
        (3, 1, "x player_info = {'player': ['a', 'b'], 'stage': ['flop'], 'seat': ['BB', 'SB']}"),
        (4, 1, "x player_info = {'player': ['a',], 'stage': ['flop'], 'seat': ['BB']}"),
        (5, 1, "x player_info = {'player': ['a'], 'stage': [None], 'seat': ['BB']}"),
        (6, 1, "x player_info = {'player': ['a'], 'stage': [5], 'seat': ['BB']}"),
        (7, 1, "x player_info = {'a': {'game_phase': 'flop'}}"),
        (8, 1, "x player_info = ['a']"),
        (9, 1, COLUMNAR),
        (9, 1, COLUMNAR),
    ]
    got = {r.reply_id: r.reason for r in RP.reply_rejects(RP.parse_replies(replies(spark, rows))).collect()}
    assert got == {1: "null_reply", 2: "no_literal", 3: "ragged", 4: "bad_literal", 5: "bad_literal",
                   6: "bad_literal", 7: "bad_literal", 8: "no_literal"}


def test_hero_is_left_out_and_newlines_removed(spark):
    text = "t player_info = {'player': ['me',\n'p1'],\n'stage': ['flop',\n'Flop'], 'seat': ['BB', 'CO']}"
    state = RP.table_state(RP.parse_replies(replies(spark, [(1, 7, text)])), shots(spark, [(7, "me")]))
    assert [(r.player, r.stage, r.seat) for r in state.collect()] == [("p1", "Flop", "CO")]


def test_latest_reply_per_screenshot(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, "a", "m", t), (2, 1, None, "m", t + dt.timedelta(1)), (3, 2, "b", "m", t), (4, 2, "c", "m", t),
         (4, 2, "c", "m", t)],
        "reply_id long, shot_id long, reply string, model string, replied_at timestamp",
    )
    got = {r.shot_id: (r.reply_id, r.reply) for r in RP.latest_replies(df).collect()}
    assert got == {1: (2, None), 2: (4, "c")}


def test_prose_is_text_before_last_marker(spark):
    df = spark.createDataFrame([("a {x} player_info = b player_info = {}",)], "reply string")
    assert df.select(RP.prose(df.reply)).first()[0] == "a {x} player_info = b "


def test_text_after_the_literal_and_repeated_names(spark):
    one = "{'a': {'game_phase': 'flop', 'table_position': 'BB'}}"
    rows = [
        (1, 1, f"player_info = {one} Note {{x}}"),
        (2, 1, f"player_info = {one}{one}"),
        (3, 1, f"player_info = {one}, {one}"),
        (4, 1, f"player_info = {one[:-1]}, 'a': {{'game_phase': 'turn', 'table_position': 'SB'}}}}"),
    ]
    parsed = RP.parse_replies(replies(spark, rows))
    assert {r.reply_id: r.reason for r in RP.reply_rejects(parsed).collect()} == {i: "bad_literal" for i in (1, 2, 3)}
    state = RP.table_state(parsed, shots(spark, [(1, None)]))
    assert [(r.player, r.stage, r.seat) for r in state.collect()] == [("a", "turn", "SB")]


def test_opponent_lookup_joins_saved_statistics(spark):
    from railbird.operators import replies as RP

    state = spark.createDataFrame(
        [(1, 1, "ann", "flop", "SB"), (1, 1, "ann", "flop", "SB"), (1, 1, "bob", "turn", "BB"), (1, 1, "eve", "turn", "BB")],
        "reply_id long, shot_id long, player string, stage string, seat string")
    depth = spark.createDataFrame(
        [("ann", "SB", None, 1, 0, 1, 0, 2), ("ann", "BB", "flop", 9, 9, 9, 9, 9), ("bob", "BB", "turn", 4, 1, 2, 1, 0)],
        "player string, seat string, max_stage string, stage_reached long, hands_won long, hands_lost long, hands_null long, n_raises long")
    street = spark.createDataFrame([("ann", "SB", "flop", 5, 3, 0.6, 0.5), ("bob", "BB", "flop", 8, 8, 1.0, 1.0)],
        "player string, seat string, stage string, n_hands long, n_raises long, raises_per_hand double, per_raises_won double")
    got = sorted(tuple(r)[2:] for r in RP.opponent_lookup(state, depth, street).collect())
    ann = ("ann", "SB", "flop", None, 1, 0, 1, 0, 2, 5, 3, 0.6, 0.5)
    assert got == [ann, ann, ("bob", "BB", "turn", "turn", 4, 1, 2, 1, 0, None, None, None, None)]
