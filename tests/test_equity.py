"""Chances to win, against hands judged and games played one by one; the deals are made up for the tests."""

import random
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from hands_fixtures import GOLDEN

from railbird.operators.equity import RANK_SUMS, chance_to_win, hand_equity, strength

FILES = "path string, text string"


def judge_five(cards):
    """Five cards as a tuple that orders like the rules do."""
    counts = Counter(card // 4 for card in cards)
    groups = sorted(((n, rank) for rank, n in counts.items()), reverse=True)
    ranks = sorted(counts, reverse=True)
    flush = len({card % 4 for card in cards}) == 1
    top = 3 if ranks == [12, 3, 2, 1, 0] else ranks[0] if len(ranks) == 5 and ranks[0] - ranks[4] == 4 else None
    if top is not None:
        return (8 if flush else 4, [top])
    kind = {(4, 1): 7, (3, 2): 6, (3, 1): 3, (2, 2): 2, (2, 1): 1, (1, 1): 0}[groups[0][0], groups[1][0]]
    return (max(kind, 5) if flush else kind, [rank for _, rank in groups])


def judge(cards):
    return max(judge_five(five) for five in combinations(cards, 5))


def test_strength_orders_hands_like_the_rules():
    rng = random.Random(1)
    # Draws from few ranks or one suit make the rare kinds common.
    decks = [range(52), range(20), [*range(0, 52, 4), 1, 5, 9], [0, 1, 2, 3, 4, 5, 6, 8, 9, 48, 49]]
    games = [rng.sample(list(deck), 7) for deck in decks for _ in range(400)]
    found = strength(list(np.array(games).T)).tolist()
    wanted = [judge(game) for game in games]
    assert {kind for kind, _ in wanted} == set(range(9))
    order = sorted(range(len(games)), key=lambda i: wanted[i])
    for a, b in zip(order, order[1:], strict=False):
        assert (found[a] < found[b]) == (wanted[a] < wanted[b]) and (found[a] == found[b]) == (wanted[a] == wanted[b])


def test_sevens_of_ranks_are_told_apart_by_one_sum():
    sevens = [ranks for ranks in combinations_with_replacement(range(13), 7) if max(Counter(ranks).values()) <= 4]
    assert len({int(RANK_SUMS[list(ranks)].sum()) for ranks in sevens}) == len(sevens) == 49205


def played_out(own, board):
    """Every game that can follow, played one by one."""
    unseen = np.setdiff1d(np.arange(52), own + board)
    points = games = 0
    for rest in combinations(unseen.tolist(), 5 - len(board)):
        mine = judge([*own, *board, *rest])
        for pair in combinations([card for card in unseen.tolist() if card not in rest], 2):
            theirs = judge([*pair, *board, *rest])
            points, games = points + (mine > theirs) + (mine == theirs) / 2, games + 1
    return points / games


def test_chances():
    own, river = (21, 34), (3, 20, 35, 40, 44)
    assert chance_to_win(own, river, 10_000) == pytest.approx(played_out(own, river))
    turn = river[:4]
    rivers = [card for card in range(52) if card not in own + turn]
    exact = np.mean([chance_to_win(own, (*turn, card), 10_000) for card in rivers])
    assert chance_to_win(own, turn, 10_000) == pytest.approx(exact, abs=0.01)
    # Well-known chances against random cards: a pair of aces, and seven-deuce of two suits.
    assert chance_to_win((48, 49), (), 10_000) == pytest.approx(0.852, abs=0.012)
    assert chance_to_win((0, 21), (), 10_000) == pytest.approx(0.346, abs=0.012)


def hand(*dealt, river=""):
    return GOLDEN.replace("*** HOLE CARDS ***", "\n".join(["*** HOLE CARDS ***", *dealt])).replace("*** SHOWDOWN", f"{river}*** SHOWDOWN")


def test_deals_and_boards(spark):
    river = "*** RIVER *** [9c 5d 2s Th] [Tc]\n*** RIVER *** [9c 5d 2s Th] [Td]\n"
    texts = [
        hand("Dealt to rex [Ah Kh] ", "Dealt to a [b] [9d 9h]", river=river), hand("Dealt to rex [Th Ts]"), hand("Dealt to rex [7c 7c]"),
        hand("Dealt to rex [7c]", "Dealt to rex [1c 7c]", "dealt to rex [7c 7d]"), hand("Dealt to rex [Ah Kh]").replace("[9c 5d 2s]\npim", "[9c 5d]\npim"),
        hand("Dealt to rex [Ah Kh]").replace("PokerStars Hand #", "Hand "), GOLDEN, None, "",
    ]
    files = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], FILES)
    rows = hand_equity(files).collect()
    boards = {(r.path, r.player, r.stage): r.board for r in rows}
    assert len(rows) == len(boards) and boards == {
        ("f0", "rex", "preflop"): "", ("f0", "rex", "flop"): "9c 5d 2s", ("f0", "rex", "turn"): "9c 5d 2s Th", ("f0", "rex", "river"): "9c 5d 2s Th Td",
        ("f0", "a [b]", "preflop"): "", ("f0", "a [b]", "flop"): "9c 5d 2s", ("f0", "a [b]", "turn"): "9c 5d 2s Th",
        ("f0", "a [b]", "river"): "9c 5d 2s Th Td",
        ("f1", "rex", "preflop"): "", ("f1", "rex", "flop"): "9c 5d 2s", ("f4", "rex", "preflop"): "", ("f4", "rex", "turn"): "9c 5d 2s Th",
    }
    first = next(r for r in rows if (r.player, r.stage) == ("a [b]", "river"))
    assert (first.hand_idx, first.line_no, first.cards) == (0, 10, "9d 9h") and first.equity > 0.95
    assert all(0 <= r.equity <= 1 for r in rows)
    assert "Exchange" not in hand_equity(files)._jdf.queryExecution().executedPlan().toString()
