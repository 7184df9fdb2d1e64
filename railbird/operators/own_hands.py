"""A user's own hands, the ones whose cards were dealt face up: what each starting hand earned, and requests for reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbird.functions.columns import MONEY
from railbird.operators.stats import combo

REVIEW_REQUEST = "You are a professional poker player called {player}. What should you have played differently in this hand, and why?\n\n{hand}"


def own_hands(results: DataFrame, hands: DataFrame) -> DataFrame:
    """The ``results`` of players whose cards their hand shows, with ``hand_text`` and ``dealt``.

    ``hands`` are hand blocks; ``dealt`` are the parts of the lines ``Dealt to NAME [...]`` from the bracket on.
    """
    dealt = F.filter(F.split("hand_text", "\n"), lambda line: line.startswith("Dealt to "))
    shown = hands.select("path", "hand_idx", "hand_text", dealt.alias("lines")).where(F.size("lines") > 0)
    start = F.concat(F.lit("Dealt to "), "player", F.lit(" ["))
    own = F.transform(F.filter("lines", lambda line: F.startswith(line, start)), lambda line: F.substr(line, F.length(start)))
    return results.join(shown, ["path", "hand_idx"]).withColumn("dealt", own).drop("lines").where(F.size("dealt") > 0)


def review_requests(own: DataFrame) -> DataFrame:
    """``(hand_id, player, request)``: the whole hand, and the question what its player could have done better."""
    before, between = REVIEW_REQUEST.removesuffix("{hand}").split("{player}")
    request = F.concat(F.lit(before), "player", F.lit(between), "hand_text")
    return own.select("hand_id", "player", request.alias("request"))


def starting_hand_results(own: DataFrame, seats: DataFrame) -> DataFrame:
    """Per player, position and starting hand: hands, hands with a gain, money won or lost, the same in big blinds.

    ``seats`` are seat lines with positions; the last one of a player in a hand counts.  Hands without two different
    cards are left out.  Hands with a big blind of 0 add nothing to ``net_bb``.
    """
    pair = F.try_element_at(F.filter("dealt", lambda line: line.rlike(r"^\[\S+ \S+\]\s*$")), F.lit(1))
    cards = own.select("path", "hand_idx", "player", "net", "stakes_bb", pair.alias("cards"))
    different = F.substring("cards", 2, 2) != F.substring("cards", 5, 2)
    cards = cards.withColumn("combo", combo(F.col("cards"))).where(F.col("combo").isNotNull() & different)
    last = seats.groupBy("path", "hand_idx", F.col("name").alias("player")).agg(F.max_by("seat", "line_no").alias("seat"))
    net = F.col("net").cast(MONEY)
    in_blinds = F.try_divide(net.cast("decimal(18,2)"), F.col("stakes_bb").cast("decimal(12,4)"))
    return cards.join(last, ["path", "hand_idx", "player"], "left").groupBy("player", "seat", "combo").agg(
        F.count(F.lit(1)).alias("n_hands"), F.count(F.when(F.col("net") > 0, 1)).alias("n_won"), F.sum(net).cast("double").alias("net"),
        F.round(F.coalesce(F.sum(in_blinds), F.lit(0)), 4).cast("double").alias("net_bb"),
    )
