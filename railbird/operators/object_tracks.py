"""Objects followed through a recording: boxes of neighbouring frames that show the same thing form a track.

Which boxes belong together depends on two frames only, but a track can run through a whole recording.  Frames are
therefore cut into chunks of frame numbers.  Each chunk also gets the boxes of the last frame before it, and links its
boxes on its own.  Tracks that come in from an earlier chunk are named by one row per such box, so the step that goes
through a recording in order sees a few rows per chunk.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbird.operators.tracking import BOX_KEY, DEFAULT_CHUNK, FRAME_KEY, distinct_boxes
from railbird.session import scratch_path

MIN_OVERLAP = 0.5
Box = tuple[int, int, float, float, float, float]  #: box_idx, cls and corners


def overlap(a: Box, b: Box) -> float:
    """The area that two boxes share, as a share of what they cover together."""
    size = lambda x1, y1, x2, y2: max(x2 - x1, 0.0) * max(y2 - y1, 0.0)
    one, other = size(*a[2:]), size(*b[2:])
    if not one or not other:
        return 0.0
    shared = size(max(a[2], b[2]), max(a[3], b[3]), min(a[4], b[4]), min(a[5], b[5]))
    return shared / (one + other - shared)


def links(earlier: list[Box], later: list[Box], min_overlap: float) -> dict[int, int]:
    """Which earlier box each later one continues, both by ``box_idx``: the largest overlaps first, each box once."""
    pairs = [(-overlap(a, b), a[0], b[0]) for a in earlier for b in later if a[1] == b[1]]
    found: dict[int, int] = {}
    taken = set()
    for share, one, other in sorted(pairs):
        if -share >= min_overlap and one not in taken and other not in found:
            found[other] = one
            taken.add(one)
    return found


def _frames_before(regions: DataFrame, chunk_size: int) -> DataFrame:
    """Each frame with its ``chunk``, the number of the frame before it and the corner of the region after that one."""
    here = F.struct("frame_no", "x1", "y1")
    frames = regions.select(*FRAME_KEY, here.alias("here"), F.floor(F.col("frame_no") / chunk_size).alias("chunk"))
    ends = frames.groupBy("stream_id", "chunk").agg(F.max("here").alias("end"))
    carried = F.lag("end").over(Window.partitionBy("stream_id").orderBy("chunk"))
    before = F.coalesce(F.lag("here").over(Window.partitionBy("stream_id", "chunk").orderBy("frame_no")), "carried")
    frames = frames.join(ends.select("stream_id", "chunk", carried.alias("carried")), ["stream_id", "chunk"]).withColumn("before", before)
    return frames.select(*FRAME_KEY, "chunk", F.col("before.frame_no").alias("previous"), F.coalesce("before.x1", F.lit(0.0)).alias("left"), F.coalesce("before.y1", F.lit(0.0)).alias("top"))


def object_tracks(regions: DataFrame, detections: DataFrame, min_overlap: float = MIN_OVERLAP, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Each box with the first box of its track: ``stream_id, frame_no, box_idx, cls, track_frame_no, track_box_idx``.

    ``regions`` has the region of interest after every frame (``stream_id, frame_no, x1, y1``), to whose corner the
    boxes of the next frame are relative.  Each frame is compared with the next one of its recording; a frame without
    boxes ends all tracks.  Boxes of the same class continue each other if they overlap by ``min_overlap``, the largest
    overlaps first, equal ones by ``box_idx``.  Copies of a box count once, and boxes of unknown frames are left out.
    """
    spark = regions.sparkSession
    placed, tracked = scratch_path(spark, "placed-boxes"), scratch_path(spark, "tracks")
    boxes = distinct_boxes(detections).join(_frames_before(regions, chunk_size), FRAME_KEY)
    boxes.select(
        *BOX_KEY, "cls", "chunk", "previous",
        *[(F.col(c) + F.col(shift)).alias(c) for c, shift in (("x1", "left"), ("y1", "top"), ("x2", "left"), ("y2", "top"))],
    ).write.parquet(placed)
    boxes = spark.read.parquet(placed)
    # The boxes before a chunk belong to it as guests.
    entered = boxes.where(F.floor(F.col("previous") / chunk_size) < F.col("chunk")).select("stream_id", F.col("chunk").alias("next"), F.col("previous").alias("frame_no")).distinct()
    guests = boxes.join(entered, FRAME_KEY).withColumn("chunk", F.col("next")).drop("next")

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["frame_no", "box_idx"], ignore_index=True)
        corners = list(zip(*(rows[c].tolist() for c in ("box_idx", "cls", "x1", "y1", "x2", "y2")), strict=True))
        numbers, previous = rows["frame_no"].tolist(), rows["previous"].fillna(-1).astype("int64").tolist()
        starts = [i for i, n in enumerate(numbers) if not i or n != numbers[i - 1]]
        last, before, tracks, heads = None, [], {}, []
        for start, end in zip(starts, [*starts[1:], len(numbers)], strict=True):
            frame = corners[start:end]
            found = links(before, frame, min_overlap) if last is not None and previous[start] == last else {}
            tracks = {box[0]: tracks[found[box[0]]] if box[0] in found else (numbers[start], box[0]) for box in frame}
            heads += [tracks[box[0]] for box in frame]
            last, before = numbers[start], frame
        rows["track_frame_no"], rows["track_box_idx"] = [h[0] for h in heads], [h[1] for h in heads]
        own = rows["frame_no"] // chunk_size == rows["chunk"]
        return rows.loc[own, [*BOX_KEY, "cls", "chunk", "track_frame_no", "track_box_idx"]]

    kinds = "stream_id long, frame_no long, box_idx int, cls int, chunk long, track_frame_no long, track_box_idx int"
    boxes.unionByName(guests).groupBy("stream_id", "chunk").applyInPandas(follow, kinds).write.parquet(tracked)
    tracks = spark.read.parquet(tracked)

    # Where a track comes in from an earlier chunk, its first box so far is one of the guests.
    edges = tracks.join(entered.drop("next").distinct(), FRAME_KEY).select("stream_id", "frame_no", "box_idx", "track_frame_no", "track_box_idx")

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("frame_no", ignore_index=True)
        first: dict[tuple, tuple] = {}
        for frame_no, box_idx, *head in rows[["frame_no", "box_idx", "track_frame_no", "track_box_idx"]].itertuples(index=False):
            first[frame_no, box_idx] = first.get(tuple(head), tuple(head))
        rows["first_frame_no"], rows["first_box_idx"] = [f[0] for f in first.values()], [f[1] for f in first.values()]
        return rows[["stream_id", "frame_no", "box_idx", "first_frame_no", "first_box_idx"]]

    whole = edges.groupBy("stream_id").applyInPandas(resolve, "stream_id long, frame_no long, box_idx int, first_frame_no long, first_box_idx int")
    whole = whole.withColumnsRenamed({"frame_no": "track_frame_no", "box_idx": "track_box_idx"})
    return tracks.join(whole, ["stream_id", "track_frame_no", "track_box_idx"], "left").select(
        *BOX_KEY, "cls", F.coalesce("first_frame_no", "track_frame_no").alias("track_frame_no"), F.coalesce("first_box_idx", "track_box_idx").alias("track_box_idx")
    )
