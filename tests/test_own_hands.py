"""A user's own hands, model readings and examples of past play, on hands made up for the tests."""

import os

from hands_fixtures import GOLDEN
from pyspark.sql import functions as F

from railbird.operators import hands as H
from railbird.operators.own_hands import own_hands, starting_hand_results
from railbird.operators.readings import check_readings, opponent_examples
from railbird.operators.results import hand_results, screenshot_hands
from railbird.plans import histories, reviews
from railbird.plans.reviews import review_hands

FILES = "path string, text string"


def hand(number, day, *dealt, bb="$0.10"):
    """GOLDEN under another id and day, with cards dealt face up."""
    text = GOLDEN.replace("00000000777", number).replace("2024/03/09", f"2024/03/{day:02d}").replace("/$0.10)", f"/{bb})")
    return text.replace("*** HOLE CARDS ***", "\n".join(["*** HOLE CARDS ***", *dealt]))


def results_of(spark, *texts):
    files = spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(texts)], FILES)
    return files, hand_results(files).cache()


def test_starting_hands(spark):
    texts = [
        hand("1", 1, "Dealt to rex [Ah Kh] "), hand("2", 2, "Dealt to rex [Kc Ac]", "Dealt to rex [2c 2d]"), hand("3", 3, "Dealt to pim [7c 7d]"),
        hand("4", 4, "Dealt to pim [7c 7c]"), hand("5", 5, "Dealt to pim [7c]"), hand("6", 6, "Dealt to re [9c 8d]"), hand("7", 7, "Dealt to pim [7h 7d]", bb="$0.00"), GOLDEN,
        hand("1", 1, "Dealt to rex [Ah Kh] "),
    ]
    files, results = results_of(spark, *texts)
    own = own_hands(results, H.split_hands(files))
    assert {(r.hand_id, r.player) for r in own.collect()} == {("1", "rex"), ("2", "rex"), ("3", "pim"), ("4", "pim"), ("5", "pim"), ("7", "pim")}
    found = {(r.player, r.seat, r.combo): r for r in starting_hand_results(own, H.seat_positions(files)).collect()}
    net = {r.player: r.net for r in results.where("hand_id = '1'").collect()}
    assert set(found) == {("rex", "BTN", "AKs"), ("pim", "UTG", "77")}
    rex, pim = found["rex", "BTN", "AKs"], found["pim", "UTG", "77"]
    assert (rex.n_hands, rex.n_won, rex.net, rex.net_bb) == (2, 2, round(2 * net["rex"], 2), round(20 * net["rex"], 4))
    assert (pim.n_hands, pim.n_won, pim.net, pim.net_bb) == (2, 0, round(2 * net["pim"], 2), round(10 * net["pim"], 4))


def test_reviews_are_asked_for_once(spark, tmp_out):
    files, results = results_of(spark, hand("1", 1, "Dealt to rex [Ah Kh]"), hand("2", 2, "Dealt to pim [{hand} x]"))
    own, log = own_hands(results, H.split_hands(files)), os.path.join(tmp_out, "calls")

    def model(fails):
        def make():
            def answer(text):
                with open(log, "a") as file:
                    file.write("x")
                if fails and "called pim" in text:
                    raise ValueError("made-up failure")
                return str(len(text))

            return answer

        return make

    first = {r.player: r for r in review_hands(spark, own, model(True), f"{tmp_out}/out").collect()}
    assert first["rex"].reply == str(len(first["rex"].request)) and first["pim"].reply is None
    assert first["pim"].request.startswith("You are a professional poker player called pim. ") and "[{hand} x]" in first["pim"].request
    assert [r.player for r in spark.read.parquet(f"{tmp_out}/out/failed").collect()] == ["pim"]
    again = {r.player: r.reply for r in review_hands(spark, own, model(False), f"{tmp_out}/out").collect()}
    assert again["rex"] == first["rex"].reply and again["pim"] and os.path.getsize(log) == 3
    assert spark.read.parquet(f"{tmp_out}/out/failed").count() == 0


def test_hands_to_review_are_worked_out_once(spark, tmp_out):
    log = os.path.join(tmp_out, "read")

    def read(text):
        with open(log, "a") as file:
            file.write("x")
        return text

    own = spark.createDataFrame([("1", "rex", "a hand")], "hand_id string, player string, hand_text string")
    own = own.withColumn("hand_text", F.udf(read)("hand_text"))
    assert [r.reply for r in review_hands(spark, own, lambda: lambda text: "fold", f"{tmp_out}/out").collect()] == ["fold"]
    assert os.path.getsize(log) == 1


def test_examples_need_the_results_of_hands_once(spark, data_dir, monkeypatch):
    calls, results = [], histories.hand_results
    monkeypatch.setattr(histories, "hand_results", lambda *args: calls.append(args) or results(*args))
    reviews.opponent_examples(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 1


def test_readings_and_examples(spark):
    files, results = results_of(spark, *[hand(str(i), i) for i in range(1, 10)], hand("8", 8))
    shots = spark.sql("select 1L shot_id, 'rex' hero, timestamp'2024-03-08 21:20:00' captured_at union all select 2L, 'nobody', timestamp'2024-03-03 21:15:40'")
    shot_hands = screenshot_hands(shots, results)
    replies = spark.createDataFrame([(10, 1, "m"), (10, 1, "m"), (11, 1, "m"), (12, 2, "m")], "reply_id long, shot_id long, model string")
    rejects = replies.where("reply_id = 11")
    rows = [(10, 1, "pim", "UTG", "flop"), (10, 1, "pim", "UTG", "turn"), (10, 1, "oda", "SB", "flop"), (10, 1, "Oda", "BB", "flop"), (10, 1, "pim", None, None), (12, 2, "pim", "UTG", "flop")]
    state = spark.createDataFrame(rows, "reply_id long, shot_id long, player string, seat string, stage string")
    checked = check_readings(replies, rejects, state.where("seat is not null"), shot_hands, H.seat_positions(files)).collect()
    assert {(r.reply_id, r.player, r.read_seat, r.real_seat, r.verdict) for r in checked} == {
        (10, "pim", "UTG", "UTG", "right"), (10, "oda", "SB", "BB", "wrong_seat"), (10, "Oda", "BB", None, "not_seated"), (10, "sol", None, "SB", "missed"),
    }
    assert len(checked) == 4 and {r.seconds_after for r in checked} == {260}

    found = opponent_examples(state, shots, shot_hands, results, H.action_table(files)).orderBy("reply_id", "stage", "example_no").collect()
    # The hand on the screen (8) is left out, and one that starts when the screenshot is taken (3) is not before it.
    assert [(r.reply_id, r.stage, r.example_no, r.hand_id) for r in found] == [
        *[(10, s, i, str(8 - i)) for s in ("flop", "turn") for i in range(1, 6)], (12, "flop", 1, "2"), (12, "flop", 2, "1"),
    ]
    assert [tuple(a) for a in found[0].actions][:3] == [("preflop", "raises $0.20 to $0.30"), ("flop", "bets $0.40"), ("flop", "calls $0.80")]
