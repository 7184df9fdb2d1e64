import os
import uuid
from types import SimpleNamespace
import base64
import json

import pytest
from pyspark.sql import functions as F

from railbird.operators import inference as I
from railbird.session import CHECKPOINT_CONF, checkpoint_root

TEMPLATES = [(1, "describe_table", "Hi {hero}, keep {other} and player_info = {...}"),
             (3, "advise_move", "{user_poker_name}/{player}/{n_plays}: {current_situation}")]


def templates(spark):
    return spark.createDataFrame(TEMPLATES, "template_id int, name string, body string")


def shots(spark):
    # Made-up image bytes; nothing decodes them.
    big = bytes(range(256)) * 2
    rows = [(1, "cap/capture_2024-05-12:23-13-25.png", big, "me"), (2, "cap/a.PNG", b"x", "me"),
            (3, "cap/b.jpg", b"x", "me"), (4, "cap/noext", b"x", "me"), (5, "cap/c.png", b"", "me"),
            (6, "cap/d.png", b"y", None)]
    return spark.createDataFrame(rows, "shot_id long, path string, content binary, hero string")


def test_png_filter_is_exact(spark):
    got = sorted(r.shot_id for r in I.png_screenshots(shots(spark)).collect())
    assert got == [1, 5, 6]


def test_requests_parse_and_round_trip_the_image(spark):
    rows = {r.shot_id: r for r in I.build_requests(shots(spark), templates(spark)).collect()}
    assert sorted(rows) == [1, 5]
    req = json.loads(rows[1].request)
    assert req[0] == {"type": "text", "text": "Hi me, keep {other} and player_info = {...}"}
    url = req[1]["image_url"]["url"]
    assert url.startswith("data:image/png;base64,") and "\n" not in url
    assert base64.b64decode(url.split(",", 1)[1]) == bytes(range(256)) * 2
    assert json.loads(rows[5].request)[1]["image_url"]["url"] == "data:image/png;base64,"


def test_batch_infer_answers_each_distinct_text_once_and_survives_failures(spark):
    def flaky_model():
        def model(text):
            if "bad" in text:
                raise ValueError("made-up failure")
            return "echo:" + text

        return model

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "bad"), (4, None)], "id long, request string")
    got = {r.id: r.reply for r in I.batch_infer(df, flaky_model).collect()}
    assert got == {1: "echo:a", 2: "echo:a", 3: None, 4: None}
    calls = I.answer(df, "request", flaky_model).count()
    assert calls == 2
    threaded = {r.id: r.reply for r in I.batch_infer(df, flaky_model, concurrency=4).collect()}
    assert threaded == got


def test_fill_template_is_single_pass(spark):
    df = spark.createDataFrame([("{player}", "p")], "user_poker_name string, player string")
    col = I.fill_template("{user_poker_name}-{player}-{missing}", {"user_poker_name": F.col("user_poker_name"),
                                                                    "player": F.col("player")})
    assert df.select(col).first()[0] == "{player}-p-{missing}"


def test_advice_from_a_model_whose_answers_vary(spark, tmp_out):
    def random_model():
        def model(text):
            name = uuid.uuid4().hex
            with open(f"{tmp_out}/{name}", "w") as call:  # one file per call
                call.write(text)
            return name

        return model

    columns = "reply_id long, shot_id long, user_poker_name string, stage string, player string, play string, seat string, n_plays long, n_raises long, n_wins long"
    inputs = spark.createDataFrame([(i, i, "me", "flop", f"p{i}", "bet", "BB", 3, 1, 1) for i in range(6)], columns)
    replies = spark.createDataFrame([(i, f"Hand {i % 3}. player_info = {{}}") for i in range(6)], "reply_id long, reply string")
    advice = I.advise(inputs, replies, "{current_situation} {player}", random_model, tasks=3)
    first, again = advice.collect(), advice.collect()
    assert sorted(first) == sorted(again) and all(r.optimal_move for r in first)
    assert len(os.listdir(tmp_out)) == 3 + 6


def test_advice_works_out_its_inputs_once(spark, tmp_out):
    def read(play):
        with open(f"{tmp_out}/read", "a") as file:
            file.write("x")
        return play

    columns = "reply_id long, shot_id long, user_poker_name string, stage string, player string, play string, seat string, n_plays long, n_raises long, n_wins long"
    inputs = spark.createDataFrame([(1, 1, "me", "flop", "p", "bet", "BB", 3, 1, 1)], columns)
    inputs = inputs.withColumn("play", F.udf(read).asNondeterministic()("play"))
    replies = spark.createDataFrame([(1, "A hand. player_info = {}")], "reply_id long, reply string")
    advice = I.advise(inputs, replies, "{current_situation} {play}", lambda: lambda text: f"<{text}>")
    assert [r.optimal_move for r in advice.collect()] == ["<<A hand. > bet>"]
    assert os.path.getsize(f"{tmp_out}/read") == 1


def test_checkpoints_need_a_shared_folder_on_a_cluster():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=context)
    with pytest.raises(ValueError, match=CHECKPOINT_CONF):
        checkpoint_root(cluster)


def test_detector_keeps_boxes_and_lists_failed_images(spark, tmp_out):
    def one_box_per_byte():
        def detector(content):
            if not content:
                raise ValueError("made up for the test: an empty image")
            return [(b, None, 1.0, 2.0, 3.0, 4.0) for b in content]

        return detector

    shots = spark.createDataFrame([(1, b"\x05\x07"), (2, b""), (3, b"\x05\x07"), (4, None)], "shot_id long, content binary")
    boxes, failed = I.detect_objects(shots, one_box_per_byte, f"{tmp_out}/boxes")
    assert sorted((r.shot_id, r.box_idx, r.cls, r.conf, r.y2) for r in boxes.collect()) == [
        (1, 0, 5, None, 4.0), (1, 1, 7, None, 4.0), (3, 0, 5, None, 4.0), (3, 1, 7, None, 4.0)]
    assert sorted(r.shot_id for r in failed.collect()) == [2, 4]
    boxes, failed = I.detect_objects(shots.limit(0), one_box_per_byte, f"{tmp_out}/none")
    assert boxes.count() == failed.count() == 0
