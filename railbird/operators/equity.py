"""How likely dealt cards were to win at each street, against one opponent with unknown cards."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.operators import hands as H

RANKS = "23456789TJQKA"
SUITS = "cdhs"
CARD = f"[{RANKS}][{SUITS}]"
DEAL_LINE = rf"(?d)^Dealt to (.+) \[({CARD}) ({CARD})\]\s*$"
BOARDS = [("flop", "*** FLOP ***", 3), ("turn", "*** TURN ***", 4), ("river", "*** RIVER ***", 5)]

# Kinds of hands at showdown in ascending order; a higher kind always wins.
HIGH_CARD, PAIR, TWO_PAIRS, TRIPS, STRAIGHT, FLUSH, FULL_HOUSE, QUADS, STRAIGHT_FLUSH = range(9)


def hand_equity(files: DataFrame, deals: int = 10_000) -> DataFrame:
    """Per deal and street the dealt cards, the board, and the chance to win a showdown, where a tie counts half.

    A deal is a line ``Dealt to NAME [c1 c2]`` of an accepted hand.  Streets with an incomplete board or a card that
    occurs twice are left out; of several marker lines for a street the last counts.  Every pair of cards that the
    opponent can hold is played about equally often, ``deals`` games or more in all, with other missing board cards each
    time; on the river the chance is exact.  Nothing is shuffled: chances are computed beside the hand they belong to.
    """
    hands = H.with_header(H.split_hands(H.read_histories(files))).where(F.col("error").isNull())
    body = F.slice("lines", F.lit(3), F.greatest(F.size("lines") - 2, F.lit(0)))
    numbered = F.transform(body, lambda line, i: F.struct((i + 2).cast("long").alias("line_no"), line.alias("line")))
    markers = F.filter(body, lambda line: line.startswith("*** "))
    dealt = hands.select(*H.HAND_KEY, markers.alias("markers"), F.filter(numbered, lambda n: n["line"].rlike(DEAL_LINE)).alias("deals"))
    part = lambda group: F.regexp_extract("line", DEAL_LINE, group)
    deal = dealt.select(*H.HAND_KEY, "markers", F.inline("deals")).select(
        *H.HAND_KEY, "line_no", part(1).alias("player"), F.array(part(2), part(3)).alias("cards"), F.explode(_streets()).alias("street")
    )
    seen = F.concat("cards", "street.board")
    whole = (F.size("street.board") == F.col("street.size")) & (F.size(F.array_distinct(seen)) == F.size(seen))
    text = deal.where(whole).select(
        *H.HAND_KEY, "line_no", "street.stage", "player", F.array_join("cards", " ").alias("cards"), F.array_join("street.board", " ").alias("board")
    )
    chance = F.pandas_udf(lambda cards, board: chances(cards, board, deals), "double")
    return text.withColumn("equity", chance("cards", "board"))


def _streets() -> Column:
    """The streets of a hand as (stage, size, board), where ``size`` is the number of cards the board should have."""

    def street(stage: str, size: int, board: Column) -> Column:
        return F.struct(F.lit(stage).alias("stage"), F.lit(size).alias("size"), board.alias("board"))

    def board(marker: str) -> Column:
        line = F.try_element_at(F.filter("markers", lambda line: line.startswith(marker)), F.lit(-1))
        bracketed = F.array_join(F.regexp_extract_all(line, F.lit(r"\[[^\[\]]*\]"), F.lit(0)), " ")
        return F.regexp_extract_all(bracketed, F.lit(rf"\b{CARD}\b"), F.lit(0))

    before = street("preflop", 0, F.array().cast("array<string>"))
    return F.array(before, *[street(stage, size, board(marker)) for stage, marker, size in BOARDS])


def chances(cards: pd.Series, board: pd.Series, deals: int) -> pd.Series:
    """The chance of each row; rows that differ only in ways that cannot matter are computed once."""
    return pd.Series([chance_to_win(*_same_chance(c, b), deals) for c, b in zip(cards, board, strict=True)], dtype="float64")


def _same_chance(cards: str, board: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Card numbers in a fixed order; before the flop only ranks count, and whether the suits are equal."""
    own, table = (tuple(sorted(RANKS.index(card[0]) * 4 + SUITS.index(card[1]) for card in text.split())) for text in (cards, board))
    if not table:
        own = (own[0] // 4 * 4, own[1] // 4 * 4 + (own[0] % 4 != own[1] % 4))
    return own, table


@lru_cache(maxsize=10_000)
def chance_to_win(own: tuple[int, ...], board: tuple[int, ...], deals: int) -> float:
    """The share of games won with ``own`` against one opponent; a card's number is 4 * rank + suit."""
    unseen = np.delete(np.arange(52), own + board)
    drawn = unseen[_draws(len(unseen), 5 - len(board), deals)]
    table = [*(np.full(1, card) for card in board), *drawn[2:]]
    mine, theirs = strength([*(np.full(1, card) for card in own), *table]), strength([*drawn[:2], *table])
    return float(np.mean((mine > theirs) + 0.5 * (mine == theirs)))


@lru_cache(maxsize=16)
def _draws(unseen: int, missing: int, deals: int) -> np.ndarray:
    """Places among the unseen cards, a column a game: two for the opponent, then the missing board cards.

    The random numbers are the same in every process, so a row's chance does not depend on where it is computed.
    """
    pairs = np.array(list(combinations(range(unseen), 2)))
    if not missing:
        return np.ascontiguousarray(pairs.T)
    pairs = np.repeat(pairs, -(-deals // len(pairs)), axis=0)
    order = np.random.default_rng(7).random((len(pairs), unseen))
    np.put_along_axis(order, pairs, 2.0, axis=1)
    return np.ascontiguousarray(np.hstack([pairs, np.argsort(order, axis=1)[:, :missing]]).T)


@lru_cache(maxsize=1)
def _rank_sets() -> tuple[np.ndarray, ...]:
    """For each set of ranks, a bit each: its highest 1, 2 and 3 ranks, its value as unpaired cards and as one suit."""
    ranks = np.arange(1 << 13)
    top = [np.zeros_like(ranks)]
    for _ in range(5):
        left = ranks & ~top[-1]
        top.append(top[-1] | np.where(left > 0, 1 << np.frexp(np.maximum(left, 1))[1] - 1, 0))
    with_low_ace = ranks << 1 | ranks >> 12
    runs = with_low_ace & with_low_ace << 1 & with_low_ace << 2 & with_low_ace << 3 & with_low_ace << 4
    straight = top[1][runs >> 1 & 8191]
    unpaired = np.where(straight > 0, _value(STRAIGHT, straight), _value(HIGH_CARD, top[5]))
    suited = np.where(straight > 0, _value(STRAIGHT_FLUSH, straight), _value(FLUSH, top[5]))
    return top[1], top[2], top[3], unpaired, np.where(np.bitwise_count(ranks) >= 5, suited, 0)


def _value(kind: int, ranks: np.ndarray, kickers: np.ndarray | int = 0) -> np.ndarray:
    return kind << 26 | ranks << 13 | kickers


def _value_of_ranks(cards: np.ndarray) -> np.ndarray:
    """The value of the best five of seven ranks, a row each, whatever their suits."""
    top1, top2, top3, unpaired, _ = _rank_sets()
    once = twice = thrice = four = np.zeros(1, dtype="int64")
    for rank in 1 << cards.T:
        four, thrice, twice, once = four | thrice & rank, thrice | twice & rank, twice | once & rank, once | rank
    best = unpaired[once]
    pair, pairs, three = top1[twice], top2[twice], top1[thrice]
    second = top1[twice & ~three]
    for found, value in [
        (pair, _value(PAIR, pair, top3[once & ~pair])),
        (pairs ^ pair, _value(TWO_PAIRS, pairs, top1[once & ~pairs])),
        (three, _value(TRIPS, three, top2[once & ~three])),
        (three * second, _value(FULL_HOUSE, three, second)),
        (four, _value(QUADS, four, top1[once & ~four])),
    ]:
        best = np.maximum(best, np.where(found > 0, value, 0))
    return best


# Seven ranks, none more than four times, have a sum of their own.
RANK_SUMS = np.array([0, 1, 5, 22, 98, 453, 2031, 8698, 22854, 83661, 262349, 636345, 1479181])
SUM_OF_CARD = np.repeat(RANK_SUMS, 4)
BIT_OF_CARD = 1 << np.arange(52) // 4 + 13 * (np.arange(52) % 4)  #: the ranks of each suit in 13 bits of their own


@lru_cache(maxsize=1)
def _strengths() -> tuple[np.ndarray, np.ndarray]:
    """The place of each hand in the order of all hands: by the sum of its seven ranks, and by the ranks of one suit."""
    ranks = np.array(list(combinations_with_replacement(range(13), 7)))
    ranks = ranks[(ranks[:, 4:] != ranks[:, :3]).all(1)]
    suited = _rank_sets()[-1]
    places = np.unique(np.concatenate([suited, _value_of_ranks(ranks)]), return_inverse=True)[1].astype("int16")
    sums = RANK_SUMS[ranks].sum(1)
    by_sum = np.zeros(sums.max() + 1, "int16")
    by_sum[sums] = places[len(suited) :]
    return by_sum, places[: len(suited)]


def strength(cards: list[np.ndarray]) -> np.ndarray:
    """A number for the best five of the seven ``cards`` of each game; the higher number wins, equal ones tie.

    Cards that are the same in all games are arrays of one.
    """
    by_sum, suited = _strengths()
    best = by_sum[sum(SUM_OF_CARD[card] for card in cards)]
    suits = sum(BIT_OF_CARD[card] for card in cards)
    shared = [card[0] & 3 for card in cards if len(card) == 1]
    for suit in range(4):
        if shared.count(suit) + len(cards) - len(shared) >= 5:
            best = np.maximum(best, suited[suits >> 13 * suit & 8191])
    return best
