"""Tracks against following every box frame by frame."""

import random

import pytest

from railbird.operators.object_tracks import object_tracks, overlap


def recording(seed):
    """Made-up frames with gaps, and boxes that drift, appear, vanish and hide each other."""
    draw = random.Random(seed)
    regions, boxes, things = [], [], []
    for frame in sorted(draw.sample(range(200), 90)):
        x, y = draw.choice([(0.0, 0.0), (3.0, 5.0)])
        before = regions[-1][2:] if regions else (0.0, 0.0)
        regions.append((seed, frame, x, y))
        things = [(c, a + draw.choice([0, 1, 2]), b) for c, a, b in things if draw.random() > 0.1]
        things += [(draw.randrange(2), draw.randrange(12), 0) for _ in range(draw.randrange(2) if things else draw.randrange(4))]
        for i, (cls, left, top) in enumerate(things):
            width = draw.choice([10, 10, 10, 0])
            corner = (left - before[0], top - before[1])
            boxes.append((seed, frame, i, cls, float(corner[0]), float(corner[1]), float(corner[0] + width), float(corner[1] + 10)))
    return regions, boxes


def expected(regions, boxes, min_overlap):
    heads, before, shift = {}, [], (0.0, 0.0)
    for stream, frame, x, y in regions:
        here = [(b[2], b[3], b[4] + shift[0], b[5] + shift[1], b[6] + shift[0], b[7] + shift[1]) for b in boxes if b[1] == frame]
        pairs = sorted((-overlap(a, b), a[0], b[0]) for _, a in before for b in here if a[1] == b[1] and overlap(a, b) >= min_overlap)
        used = [set(), set()]
        for _, one, other in pairs:
            if one not in used[0] and other not in used[1]:
                used[0].add(one)
                used[1].add(other)
                heads[frame, other] = heads[before[0][0], one]
        for b in here:
            heads.setdefault((frame, b[0]), (frame, b[0]))
            yield stream, frame, b[0], b[1], *heads[frame, b[0]]
        before, shift = [(frame, b) for b in here], (x, y)


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
def test_tracks_equal_a_frame_by_frame_replay(spark, chunk_size):
    recordings = [recording(seed) for seed in range(3)]
    regions = spark.createDataFrame([r for rs, _ in recordings for r in rs], "stream_id long, frame_no long, x1 double, y1 double")
    rows = [b for _, bs in recordings for b in bs]
    rows += rows[:9] + [(0, 999, 0, 1, 0.0, 0.0, 9.0, 9.0)]  # boxes stored twice, and one of an unknown frame
    boxes = spark.createDataFrame(rows, "stream_id long, frame_no long, box_idx int, cls int, x1 double, y1 double, x2 double, y2 double")
    found = sorted(map(tuple, object_tracks(regions, boxes, chunk_size=chunk_size).collect()))
    assert found == sorted(row for rs, bs in recordings for row in expected(rs, bs, 0.5))
    assert len({row[4:] for row in found}) < len(found) / 2


def test_overlap():
    assert overlap((0, 0, 0, 0, 10, 10), (1, 0, 5, 0, 15, 10)) == pytest.approx(1 / 3)
    assert overlap((0, 0, 0, 0, 0, 10), (1, 0, 0, 0, 0, 10)) == overlap((0, 0, 0, 0, 1, 1), (1, 0, 2, 2, 3, 3)) == 0


def test_no_boxes(spark):
    regions = spark.createDataFrame([(1, 1, 0.0, 0.0)], "stream_id long, frame_no long, x1 double, y1 double")
    boxes = spark.createDataFrame([], "stream_id long, frame_no long, box_idx int, cls int, x1 double, y1 double, x2 double, y2 double")
    assert object_tracks(regions, boxes).collect() == []
