"""Ratings against the solved equations, and betting patterns against counting every subsequence."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hands_fixtures import EDGES, GOLDEN

from railbird.operators import hands as H
from railbird.operators.lines import common_patterns, player_lines
from railbird.operators.ratings import player_ratings
from railbird.operators.results import hand_results


def solved(results, players):
    won = np.zeros((len(players), len(players)))
    for hand in {r[0] for r in results}:
        nets = [(players.index(p), net) for h, p, net in results if h == hand]
        for a, x in nets:
            for b, y in nets:
                won[a, b] += x > 0 > y
    level, games = np.zeros(len(players)), won + won.T
    for _ in range(30):
        beats = 1 / (1 + np.exp(level[None, :] - level[:, None]))
        weight = games * beats * (1 - beats)
        slope = won.sum(1) - (games * beats).sum(1) - level
        level += np.linalg.solve(np.diag(weight.sum(1) + 1) - weight, slope)
    return won.sum(1), won.sum(0), np.exp(level)


def test_ratings_solve_the_equations(spark):
    draw = random.Random(4)
    players = [f"p {i}" for i in range(12)]
    rows = []
    for hand in range(250):
        seated = draw.sample(range(11), draw.randint(2, 5))
        nets = [draw.gauss(i - 5, 6) if draw.random() > 0.2 else 0.0 for i in seated]
        rows += [(str(hand), players[i], net) for i, net in zip(seated, nets, strict=True)]
    rows.append(("alone", players[11], 3.0))
    found = {r.player: r for r in player_ratings(spark.createDataFrame(rows, "hand_id string, player string, net double")).collect()}
    for player, won, lost, strength in zip(players, *solved(rows, players), strict=True):
        assert (found[player].n_won, found[player].n_lost) == (won, lost)
        assert found[player].strength == pytest.approx(strength, rel=0.01)
    assert found[players[11]].strength == 1


def test_ratings_without_hands(spark):
    assert player_ratings(spark.createDataFrame([], "hand_id string, player string, net double")).collect() == []


@pytest.mark.parametrize("share", [0.02, 0.2])
def test_patterns_equal_counted_subsequences(spark, share):
    draw = random.Random(5)
    lines = [(draw.choices("abcd", k=draw.randint(1, 6)), draw.random() < 0.4) for _ in range(300)]
    counts, wins = Counter(), Counter()
    for line, won in lines:
        held = {c for k in range(1, 7) for c in combinations(line, k)}
        counts.update(held)
        wins.update(held if won else ())
    expected = {(", ".join(p), n, wins[p]) for p, n in counts.items() if n >= share * len(lines)}
    found = common_patterns(spark.createDataFrame(lines, "line array<string>, won boolean"), share)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 4
    assert common_patterns(spark.createDataFrame([], "line array<string>, won boolean")).collect() == []


def test_lines_of_a_hand(spark):
    files = spark.createDataFrame([("a", GOLDEN), ("b", GOLDEN), ("c", EDGES)], "path string, text string")
    lines = {r.player: r for r in player_lines(hand_results(files), H.action_table(files)).where("hand_id = '00000000777'").collect()}
    assert lines["rex"].line == ["preflop call", "flop raise", "turn bet"] and lines["rex"].won
    assert lines["pim"].line == ["preflop raise", "flop bet", "flop call", "turn check", "turn fold"] and not lines["pim"].won
    assert set(lines) == {"oda", "pim", "rex", "sol"}
