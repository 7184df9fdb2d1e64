import pytest
from pyspark.sql import functions as F

from railbird.operators import hands as H
from hands_fixtures import EDGE_ROWS, EDGES, GOLDEN, GOLDEN_ROWS, files

COLS = ["stage", "sequential_number", "player", "seat", "action", "chips", "pot", "winner", "chips_won"]


def rows_of(df):
    out = []
    for r in df.orderBy("path", "hand_idx", "line_no", "sub").select(*COLS).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return out


def test_golden_hand_row_for_row(spark):
    assert rows_of(H.action_table(files(spark, ("a.txt", GOLDEN)))) == GOLDEN_ROWS


def test_edge_cases_row_for_row(spark):
    assert rows_of(H.action_table(files(spark, ("b.txt", EDGES)))) == EDGE_ROWS


def test_line_ends_bom_and_blank_blocks_do_not_change_rows(spark):
    crlf = "﻿" + GOLDEN.replace("\n", "\r\n") + "\r\n\r\n\r\n\r\n\r\n\r\n  \n"
    assert rows_of(H.action_table(files(spark, ("a.txt", crlf)))) == GOLDEN_ROWS


def test_misspelt_showdown_gives_no_winner(spark):
    text = GOLDEN.replace("*** SHOWDOWN ***", "*** SHOW DOWN ***")
    df = H.action_table(files(spark, ("a.txt", text)))
    assert df.count() == 12
    assert df.where(F.col("winner").isNotNull()).count() == 0


def test_whole_dollar_stakes_are_rejected_not_fatal(spark):
    bad = GOLDEN.replace("($0.05/$0.10)", "($1/$2)")
    f = files(spark, ("a.txt", bad + "\n\n\n" + EDGES))
    rejects = H.hand_rejects(f).collect()
    assert [(r.hand_idx, r.reason) for r in rejects] == [(0, "stakes")]
    assert H.action_table(f).select("hand_idx").distinct().collect()[0][0] == 1


def test_hand_idx_counts_empty_pieces(spark):
    text = GOLDEN + "\n\n\n\n\n\n\n" + EDGES
    hands = H.split_hands(H.read_histories(files(spark, ("a.txt", text)))).orderBy("hand_idx").collect()
    assert [h.hand_idx for h in hands] == [0, 2]


def test_header_errors_in_order(spark):
    blocks = [
        "PokerStars Hand #1: Hold'em No Limit ($0.01/$0.02) - 2024/01/05 10:00:00",
        "PokerStars Hand: Hold'em No Limit ($0.01/$0.02) - x\nTable 'T' Seat #1",
        "PokerStars Hand #2: Hold'em ($1/$2) - x\nTable 'T' Seat #1",
        "PokerStars Hand #3: Hold'em ($0.01/$0.02)\nTable 'T' Seat #1",
        "PokerStars Hand #4: Hold'em ($0.01/$0.02) - x\nTable T Seat #1",
        "PokerStars Hand #5: Hold'em ($0.01/$0.02) - x\nTable 'T' no button",
    ]
    f = files(spark, ("a.txt", "\n\n\n".join(blocks)))
    got = [r.error for r in H.hand_headers(f).orderBy("hand_idx").collect()]
    assert got == ["too_short", "hand_id", "stakes", "date_time", "table", "button_seat"]


def test_same_hand_in_two_files_is_parsed_twice(spark):
    df = H.action_table(files(spark, ("a.txt", GOLDEN), ("b.txt", GOLDEN)))
    assert df.count() == 26


def test_positions_wrap_round_six_seats(spark):
    text = (
        "PokerStars Hand #7: Hold'em No Limit ($0.01/$0.02) - d\n"
        "Table 'T' 9-max Seat #8 is the button\n"
        "Seat 1: a ($1 in chips)\nSeat 8: b ($1 in chips)\nSeat 9: c ($1 in chips) is sitting out\n"
        "a: folds\nb: folds\nc: folds"
    )
    got = {r.name: r.seat for r in H.seat_positions(files(spark, ("a.txt", text))).collect()}
    # (1 - 8) mod 6 = 5, (8 - 8) mod 6 = 0, (9 - 8) mod 6 = 1
    assert got == {"a": "HJ", "b": "BTN", "c": "SB"}


def test_parse_does_not_depend_on_partitioning(spark):
    f = files(spark, ("a.txt", GOLDEN), ("b.txt", EDGES), ("c.txt", GOLDEN + "\n\n\n" + EDGES))
    one = H.action_table(f.coalesce(1))
    many = H.action_table(f.repartition(3))
    assert sorted(one.collect()) == sorted(many.collect())


def test_ingest_plan_has_no_shuffle_and_no_python(spark):
    df = H.action_table(files(spark, ("a.txt", GOLDEN)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_every_block_is_accepted_or_rejected(spark, data_dir, sf):
    from railbird.sources.tables import read_table

    f = read_table(spark, f"{data_dir}/{sf}", "hand_files").select("path", "text")
    blocks = H.split_hands(H.read_histories(f)).count()
    rejected = H.hand_rejects(f).count()
    accepted = H.with_header(H.split_hands(H.read_histories(f))).where("error is null").count()
    assert blocks == rejected + accepted


def test_a_block_of_many_hands_equals_a_line_by_line_reading(spark):
    """One block whose hands are not separated: each seat line starts its player's stack again."""
    hand = [
        "Seat 1: ann ($10 in chips)", "Seat 2: bob ($9 in chips)", "*** HOLE CARDS ***", "ann: bets $0.50",
        "bob: calls $0.50", "*** FLOP *** [2c 3c 4c]", "ann: bets $1.25", "bob: folds",
    ]  # made-up hands
    lines = [*GOLDEN.split("\n")[:2], *hand * 300]
    rows = H.action_table(files(spark, ("long.txt", "\n".join(lines)))).orderBy("line_no").collect()
    want, stacks, pot, number, stage = [], {}, 0.0, 0, "preflop"
    for line in lines[2:]:
        if line.startswith("Seat"):
            stacks[line[8:11]] = 10.0 if "ann" in line else 9.0
        elif line.startswith("***"):
            stage = "flop" if "FLOP" in line else "preflop"
            pot, number = (0.0, 0) if stage == "flop" else (pot, number)
        else:
            spent = float(line.split("$")[1]) if "$" in line else 0.0
            pot, number = pot + spent, number + 1
            stacks[line[:3]] -= spent
            want.append((line[:3], stage, number, pot, stacks[line[:3]]))
    assert [(r.player, r.stage, r.sequential_number, r.pot, r.chips) for r in rows] == want
