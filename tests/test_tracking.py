import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railbird.operators import tracking as TR
from railbird.schemas import TABLES

TARGET_SCHEMA = ("stream_id long, frame_no long, width int, height int, n_boxes long, hit boolean, "
                 "bx1 double, by1 double, bx2 double, by2 double")
DET_SCHEMA = ("stream_id long, frame_no long, box_idx int, cls int, conf double, x1 double, y1 double, "
              "x2 double, y2 double, written_at timestamp")


def replay(rows, max_misses=5):
    """Frame-by-frame replay, the expected result."""
    out = {}
    for s in sorted({r[0] for r in rows}):
        frames = sorted((r for r in rows if r[0] == s), key=lambda r: r[1])
        w, h = frames[0][2], frames[0][3]
        x1, y1, x2, y2, m = 0.0, 0.0, float(w), float(h), 0
        for r in frames:
            if r[5]:
                x1, y1 = x1 + r[6] - 2, y1 + r[7] - 2
                x2, y2 = x1 + (r[8] - r[6]) + 3, y1 + (r[9] - r[7]) + 5
                m = 0
            else:
                m += max(r[4], 1)
            if m >= max_misses:
                x1, y1, x2, y2 = 0.0, 0.0, float(w), float(h)
            out[(s, r[1])] = (m, x1, y1, x2, y2)
    return out


def test_golden_stream(spark):
    rows = [(1, 0, 1920, 1080, 3, True, 100.0, 50.0, 500.0, 350.0), (1, 1, 1920, 1080, 1, True, 4.0, 3.0, 400.0, 300.0),
            (1, 2, 1920, 1080, 0, False, None, None, None, None), (1, 3, 1920, 1080, 3, False, None, None, None, None),
            (1, 4, 1920, 1080, 0, False, None, None, None, None), (1, 5, 1920, 1080, 0, False, None, None, None, None),
            (1, 6, 1920, 1080, 1, True, 10.0, 20.0, 110.0, 220.0)]
    got = [(r.misses, r.x1, r.y1, r.x2, r.y2) for r in
           TR.track_roi(spark.createDataFrame(rows, TARGET_SCHEMA), chunk_size=2).orderBy("frame_no").collect()]
    assert got == [(0, 98, 48, 501, 353), (0, 100, 49, 499, 351), (1, 100, 49, 499, 351), (4, 100, 49, 499, 351),
                   (5, 0, 0, 1920, 1080), (6, 0, 0, 1920, 1080), (0, 8, 18, 111, 223)]


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), chunk=st.sampled_from([1, 2, 3, 7, 50, 1 << 16]))
def test_chunked_scan_equals_replay(spark, seed, chunk):
    rng = random.Random(seed)
    rows = []
    for s in range(3):
        fn = rng.randint(0, 5)
        for _ in range(rng.randint(1, 80)):
            fn += rng.randint(1, 4)
            hit = rng.random() < 0.3
            nb = rng.randint(1, 3) if hit else rng.choice([0, 0, 1, 2, 4])
            box = (float(rng.randint(-1, 40)), float(rng.randint(0, 30)), float(rng.randint(50, 99)),
                   float(rng.randint(40, 99))) if hit else (None,) * 4
            rows.append((s, fn, 640, 480, nb, hit) + box)
    expected = replay(rows)
    got = TR.track_roi(spark.createDataFrame(rows, TARGET_SCHEMA), chunk_size=chunk).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.stream_id, r.frame_no)]
        assert r.misses == e[0]
        assert all(abs(a - b) < 1e-9 for a, b in zip((r.x1, r.y1, r.x2, r.y2), e[1:]))


def test_more_boxes_are_grouped_in_more_partitions(spark):
    detections = spark.range(10**9).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in TABLES["detections"].fields])  # planned, never run
    plan = TR.distinct_boxes(detections)._jdf.queryExecution().executedPlan().toString()
    assert int(re.search(r"hashpartitioning\(stream_id\S+, frame_no\S+, (\d+)\)", plan)[1]) > 1000


def test_more_frames_are_replayed_in_more_partitions(spark):
    schema = spark.createDataFrame([], TARGET_SCHEMA).schema
    targets = spark.range(10**9).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in schema.fields])  # planned, never run
    plan = TR.track_roi(targets)._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"hashpartitioning\(stream_id\S+, chunk\S+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert found and min(map(int, found)) > 1000


def test_first_target_box_dedups_and_keeps_empty_frames(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    t = dt.datetime(2024, 1, 1)
    frames = spark.createDataFrame([(1, 0), (1, 1), (1, 2)], "stream_id long, frame_no long")
    det = spark.createDataFrame(
        [(1, 0, 0, 2, 0.5, 1.0, 1.0, 2.0, 2.0, t), (1, 0, 1, 13, 0.9, 5.0, 6.0, 7.0, 8.0, t),
         (1, 0, 1, 13, 0.9, 5.0, 6.0, 7.0, 8.0, t), (1, 0, 2, 13, 0.9, 9.0, 9.0, 10.0, 10.0, t),
         (1, 1, 0, 4, None, 1.0, 1.0, 2.0, 2.0, t), (1, 9, 0, 13, 0.1, 1.0, 1.0, 2.0, 2.0, t)],
        DET_SCHEMA,
    )
    got = {r.frame_no: (r.n_boxes, r.hit, r.bx1) for r in TR.first_target_box(frames, det).collect()}
    assert got == {0: (3, True, 5.0), 1: (1, False, None), 2: (0, False, None)}
    counts = {(r.stream_id, r.cls): (r.n_boxes, r.n_frames, r.avg_conf, r.label) for r in TR.detection_class_counts(
        det, spark.createDataFrame([(13, "poker_table")], "cls int, label string")).collect()}
    assert counts[(1, 13)] == (3, 2, (0.9 + 0.9 + 0.1) / 3, "poker_table")
    assert counts[(1, 4)] == (1, 1, None, None)
    valid = TR.validated_detections(frames.withColumn("captured_at", F.lit(t)), det)
    assert valid.where("known_frame").count() == 4 and valid.where("not known_frame").count() == 1


def test_stream_waits_for_late_frames_and_sets_aside_later_ones(spark, tmp_out):
    import datetime as dt

    from railbird.streaming import jobs as J

    schema = TARGET_SCHEMA + ", captured_at timestamp"
    rng = random.Random(5)
    rows = []
    for n in range(60):
        hit = rng.random() < 0.4
        box = (float(rng.randint(-1, 40)), 7.0, 90.0, 80.0) if hit else (None,) * 4
        rows.append((1, n, 640, 480, 2 if hit else rng.choice([0, 1, 3]), hit, *box, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)))
    # Frame 20 arrives 10 minutes late and is waited for; frame 3 arrives after frame 30 was replayed.
    first = [r for r in rows if r[1] < 30 and r[1] not in (3, 20)]
    second = [r for r in rows if r[1] >= 30 or r[1] == 20]
    last = [rows[3], (1, *[None] * 10)]
    for wave in (first, second, last):
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(f"{tmp_out}/in")
        stream = J.table_stream(spark, f"{tmp_out}/in", spark.createDataFrame([], schema).schema)
        J.start_roi_stream(stream, f"{tmp_out}/out", f"{tmp_out}/late", f"{tmp_out}/ckpt", wait_minutes=15).awaitTermination()
    assert [(r.stream_id, r.frame_no) for r in J.read_batches(spark, f"{tmp_out}/late").collect()] == [(1, 3)]
    got = {(r.stream_id, r.frame_no): (r.misses, r.x1, r.y1, r.x2, r.y2) for r in J.read_batches(spark, f"{tmp_out}/out").collect()}
    assert got == replay([r[:-1] for r in rows if r[1] != 3])


def test_detections_without_known_frames_are_all_set_aside(spark, tmp_out):
    import datetime as dt

    from railbird.plans import tracking

    at = dt.datetime(2024, 1, 1)
    det = spark.createDataFrame([(1, 9, 0, 13, 0.1, 1.0, 1.0, 2.0, 2.0, at)], DET_SCHEMA)
    frames = spark.createDataFrame([], "stream_id long, frame_no long, captured_at timestamp")
    valid, unknown = tracking.write_validated_detections(frames, det, f"{tmp_out}/checked")
    assert valid.count() == 0 and unknown.count() == 1
