import os

from railbird.operators import hands as H
from railbird.operators.inference import png_screenshots
from railbird.sources.captures import read_capture_dir
from railbird.sources.files import list_files, read_history_dir, read_image_dir
from hands_fixtures import GOLDEN


def test_history_dir_reads_whole_files_with_odd_names(spark, tmp_out):
    d = os.path.join(tmp_out, "hh", "2024")
    os.makedirs(d)
    name = "HH20240730 Cobalt I - $0.25-$0.50 - USD Hold'em.txt"
    with open(os.path.join(d, name), "w", newline="") as fh:
        fh.write(GOLDEN.replace("\n", "\r\n"))
    files = read_history_dir(spark, os.path.join(tmp_out, "hh"))
    row = files.first()
    assert row.path.endswith(f"/{name}")
    assert row.length == os.path.getsize(os.path.join(d, name))
    assert H.action_table(files).count() == 13
    assert [r.path for r in list_files(spark, os.path.join(tmp_out, "hh")).collect()] == [row.path]


def test_image_dir_keeps_exact_png_names(spark, tmp_out):
    d = os.path.join(tmp_out, "shots")
    os.makedirs(d)
    # Made-up image bytes.  Spark's file sources cannot read names containing ':';
    # folders of such captures go through a table of (path, content) instead.
    for name in ["capture_2024-05-12_23-13-25.png", "b.PNG", "c.jpg", "noext"]:
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(b"not really an image")
    shots = read_image_dir(spark, d)
    names = sorted(p.rsplit("/", 1)[-1] for p in (r.path for r in png_screenshots(shots).collect()))
    assert names == ["capture_2024-05-12_23-13-25.png"]


def test_colon_names_in_a_screenshot_table(spark):
    df = spark.createDataFrame([(1, "cap/capture_2024-05-12:23-13-25.png", b"x")], "shot_id long, path string, content binary")
    assert png_screenshots(df).count() == 1


def test_capture_dir_reads_names_with_times(spark, tmp_out):
    # Made-up image bytes, some of them none.
    content = {"capture_2024-05-12:23-13-25.png": b"a" * 50, "sub/b:c.PNG": b"", "d 'e' $.png": b"xyz", "ü:1.jpg": bytes(range(256))}
    os.makedirs(os.path.join(tmp_out, "sub"))
    for name, data in content.items():
        with open(os.path.join(tmp_out, name), "wb") as file:
            file.write(data)
    for task_bytes in (1, 1 << 20):
        shots = read_capture_dir(spark, tmp_out, task_bytes)
        rows = {os.path.relpath(r.path, tmp_out): r for r in shots.collect()}
        assert {name: bytes(r.content) for name, r in rows.items()} == content
        assert all(r.length == len(r.content) and r.modification_time for r in rows.values())
        assert shots.rdd.getNumPartitions() == (4 if task_bytes == 1 else 1)
    assert sorted(os.path.basename(r.path) for r in png_screenshots(shots).collect()) == ["capture_2024-05-12:23-13-25.png", "d 'e' $.png"]


def test_empty_capture_dir(spark, tmp_out):
    assert read_capture_dir(spark, tmp_out).collect() == []
