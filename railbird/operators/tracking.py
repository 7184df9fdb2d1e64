"""Recorded detections: per-frame targets and the moving region of interest.

The tracker replays, per recording (``stream_id``) in ``frame_no`` order, a
region that follows the first box of the target class: a hit moves the region
by the box's corner (boxes are relative to the region in force) and clears the
miss count; otherwise misses grow by the number of boxes (1 for an empty
frame), and from five misses on the region is the full frame.

A per-stream window would put one recording in one task, and one recording may
hold a large share of all frames.  The replay is therefore a parallel scan:

* the miss count is a running sum of increments that restarts at each hit,
* the region's corner is a running sum of hit offsets that restarts at each
  frame with five or more misses,
* the box size is the last hit's.

Each is an associative scan, so frames are cut into chunks of ``chunk_size``
frame numbers per stream.  Every chunk is scanned on its own (window over
``(stream_id, chunk)``), a summary row per chunk gives the value carried into
the next chunk (a window over the few summary rows of each stream), and the
carry is joined back.  Results equal a frame-by-frame replay whatever the
chunk size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.partitions import partition_by

TARGET_CLASS = 13
MAX_MISSES = 5
DEFAULT_CHUNK = 1 << 16
FRAME_KEY = ["stream_id", "frame_no"]
BOX_KEY = ["stream_id", "frame_no", "box_idx"]


def distinct_boxes(detections: DataFrame) -> DataFrame:
    """Detections with stored-twice rows dropped, hash-partitioned by frame.

    Copies of a box are equal in every column, so partitioning by (stream_id,
    frame_no) puts copies together and later per-frame steps need no other
    shuffle of the detection log.
    """
    return partition_by(detections, *FRAME_KEY).dropDuplicates(BOX_KEY)


def first_target_box(
    frames: DataFrame, detections: DataFrame, target_cls: int = TARGET_CLASS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per frame: distinct box count and the target box with the smallest box_idx, then the frame columns in ``keep``."""
    per_frame = distinct_boxes(detections).groupBy(*FRAME_KEY).agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.min_by(F.struct("x1", "y1", "x2", "y2"), F.when(F.col("cls") == target_cls, F.col("box_idx"))).alias("b"),
    )
    out = frames.select(*FRAME_KEY, *keep).join(per_frame, FRAME_KEY, "left")
    return out.select(
        *FRAME_KEY,
        F.coalesce(F.col("n_boxes"), F.lit(0)).cast("long").alias("n_boxes"),
        F.col("b").isNotNull().alias("hit"),
        F.col("b.x1").alias("bx1"),
        F.col("b.y1").alias("by1"),
        F.col("b.x2").alias("bx2"),
        F.col("b.y2").alias("by2"),
        *keep,
    )


def _segmented_carry(summary: DataFrame, restart: str, tail: str, total: str, out: str) -> DataFrame:
    """Carry of a running sum that restarts at marked elements, into each chunk.

    ``summary`` has one row per (stream_id, chunk) with ``restart`` (the chunk
    has a restart), ``tail`` (the sum after its last restart, or the total) and
    ``total``.  The carry into chunk k sums the tail of the last restarting
    chunk before k and the totals of the chunks in between.
    """
    w = Window.partitionBy("stream_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    cum_before = F.coalesce(F.sum(total).over(w), F.lit(0.0))
    with_cum = summary.withColumn("_cum_before", cum_before)
    last = F.last(
        F.when(F.col(restart), F.struct(F.col(tail).alias("tail"), (F.col("_cum_before") + F.col(total)).alias("through"))),
        ignorenulls=True,
    ).over(w)
    with_last = with_cum.withColumn("_last", last)
    carry = F.when(
        F.col("_last").isNull(), F.col("_cum_before")
    ).otherwise(F.col("_last.tail") + F.col("_cum_before") - F.col("_last.through"))
    return with_last.withColumn(out, carry).drop("_cum_before", "_last")


def track_roi(targets: DataFrame, chunk_size: int = DEFAULT_CHUNK, max_misses: int = MAX_MISSES) -> DataFrame:
    """Replay the region of interest over every stream.

    ``targets`` is :func:`first_target_box` with ``width`` and ``height``.  Returns
    one row per frame with ``misses``, the region after the frame, ``hit`` and
    ``reset_start`` (a frame that begins a run of reset frames).
    """
    chunk = F.floor(F.col("frame_no") / F.lit(chunk_size)).cast("long")
    df = partition_by(targets.withColumn("chunk", chunk), "stream_id", "chunk").withColumn(
        "inc", F.when(F.col("hit"), F.lit(0.0)).otherwise(F.greatest(F.col("n_boxes"), F.lit(1)).cast("double"))
    )
    local = Window.partitionBy("stream_id", "chunk").orderBy("frame_no")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Misses: a running sum of increments restarting at each hit.
    df = df.withColumns(
        {
            "_hits": F.sum(F.col("hit").cast("int")).over(upto),
            "_p": F.sum("inc").over(upto),
        }
    )
    df = df.withColumn("_p_hit", F.max(F.when(F.col("hit"), F.col("_p"))).over(upto))
    miss_summary = df.groupBy("stream_id", "chunk").agg(
        (F.max(F.col("hit").cast("int")) == 1).alias("restart"),
        F.sum("inc").alias("total"),
        (F.sum("inc") - F.coalesce(F.max(F.when(F.col("hit"), F.col("_p"))), F.lit(0.0))).alias("tail"),
    )
    miss_carry = _segmented_carry(miss_summary, "restart", "tail", "total", "carry_misses").select(
        "stream_id", "chunk", "carry_misses"
    )
    df = df.join(miss_carry, ["stream_id", "chunk"], "left")
    misses = F.when(F.col("_hits") > 0, F.col("_p") - F.col("_p_hit")).otherwise(F.col("carry_misses") + F.col("_p"))
    df = df.withColumn("misses", misses)
    df = df.withColumn("reset", F.col("misses") >= max_misses)
    prev = F.coalesce(F.lag("misses").over(local), F.col("carry_misses"))
    df = df.withColumn("reset_start", F.col("reset") & (prev < max_misses))

    # Region corner: a running sum of hit offsets restarting at each reset frame.
    off_x = F.when(F.col("hit"), F.col("bx1") - 2).otherwise(F.lit(0.0))
    off_y = F.when(F.col("hit"), F.col("by1") - 2).otherwise(F.lit(0.0))
    df = df.withColumns({"_ox": off_x, "_oy": off_y})
    df = df.withColumns(
        {
            "_resets": F.sum(F.col("reset").cast("int")).over(upto),
            "_qx": F.sum("_ox").over(upto),
            "_qy": F.sum("_oy").over(upto),
            "_size": F.last(
                F.when(F.col("hit"), F.struct((F.col("bx2") - F.col("bx1")).alias("w"), (F.col("by2") - F.col("by1")).alias("h"))),
                ignorenulls=True,
            ).over(upto),
        }
    )
    df = df.withColumns(
        {
            "_qx_reset": F.last(F.when(F.col("reset"), F.col("_qx")), ignorenulls=True).over(upto),
            "_qy_reset": F.last(F.when(F.col("reset"), F.col("_qy")), ignorenulls=True).over(upto),
        }
    )
    corner_summary = df.groupBy("stream_id", "chunk").agg(
        (F.max(F.col("reset").cast("int")) == 1).alias("restart"),
        F.sum("_ox").alias("total_x"),
        F.sum("_oy").alias("total_y"),
        F.max_by(F.struct("_qx", "_qy", "_qx_reset", "_qy_reset", "_size"), "frame_no").alias("end"),
    )
    corner_summary = corner_summary.withColumns(
        {
            "tail_x": F.col("end._qx") - F.coalesce(F.col("end._qx_reset"), F.lit(0.0)),
            "tail_y": F.col("end._qy") - F.coalesce(F.col("end._qy_reset"), F.lit(0.0)),
        }
    )
    cx = _segmented_carry(corner_summary, "restart", "tail_x", "total_x", "carry_x")
    cxy = _segmented_carry(cx, "restart", "tail_y", "total_y", "carry_y")
    w_prev = Window.partitionBy("stream_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    corner_carry = cxy.withColumn("carry_size", F.last(F.col("end._size"), ignorenulls=True).over(w_prev)).select(
        "stream_id", "chunk", "carry_x", "carry_y", "carry_size"
    )
    df = df.join(corner_carry, ["stream_id", "chunk"], "left")

    in_first_epoch = F.col("_resets") == 0
    x1 = F.when(in_first_epoch, F.col("carry_x") + F.col("_qx")).otherwise(F.col("_qx") - F.col("_qx_reset"))
    y1 = F.when(in_first_epoch, F.col("carry_y") + F.col("_qy")).otherwise(F.col("_qy") - F.col("_qy_reset"))
    size = F.coalesce(F.col("_size"), F.when(in_first_epoch, F.col("carry_size")))
    full_w = F.col("width").cast("double")
    full_h = F.col("height").cast("double")
    tracked = F.col("reset") | size.isNull()
    return df.select(
        *FRAME_KEY,
        F.col("misses").cast("long").alias("misses"),
        F.when(tracked, F.lit(0.0)).otherwise(x1).alias("x1"),
        F.when(tracked, F.lit(0.0)).otherwise(y1).alias("y1"),
        F.when(tracked, full_w).otherwise(x1 + size["w"] + 3).alias("x2"),
        F.when(tracked, full_h).otherwise(y1 + size["h"] + 5).alias("y2"),
        "hit",
        "reset_start",
    )


def roi_resets_per_stream(tracked: DataFrame, max_misses: int = MAX_MISSES) -> DataFrame:
    """Per stream: frames, target hits, frames spent reset, and runs of reset frames."""
    return tracked.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(F.col("hit"), 1)).alias("n_hits"),
        F.count(F.when(F.col("misses") >= max_misses, 1)).alias("n_reset_frames"),
        F.count(F.when(F.col("reset_start"), 1)).alias("n_resets"),
    )


def detection_class_counts(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Per stream and class: distinct boxes, frames with the class, mean confidence, label.

    One shuffle of the detection log (by frame); the per-frame-and-class rows
    are then combined with map-side partial aggregation.  The class lookup is
    a fixed table of a few rows and is broadcast.
    """
    per_frame = distinct_boxes(detections).groupBy("stream_id", "frame_no", "cls").agg(
        F.count(F.lit(1)).alias("n"), F.sum("conf").alias("conf_sum"), F.count("conf").alias("conf_n")
    )
    counts = per_frame.groupBy("stream_id", "cls").agg(
        F.sum("n").alias("n_boxes"),
        F.count(F.lit(1)).alias("n_frames"),
        (F.sum("conf_sum") / F.sum("conf_n")).alias("avg_conf"),
    )
    return with_class_labels(counts, classes).select("stream_id", "cls", "label", "n_boxes", "n_frames", "avg_conf")


def with_class_labels(counts: DataFrame, classes: DataFrame) -> DataFrame:
    return counts.join(F.broadcast(classes.select("cls", "label")), "cls", "left")


def added_class_sums(earlier: DataFrame, fresh: DataFrame) -> DataFrame:
    """What the boxes in ``fresh`` add to the sums per stream and class, given the ``earlier`` boxes of their frames.

    Copies of a box, within ``fresh`` or of an earlier one, add nothing.  A frame is counted for a class when its first
    box of that class arrives.  ``conf_sum`` and ``conf_n`` are the sum and number of confidences that are not null.
    """
    box = ["stream_id", "frame_no", "box_idx", "cls", "conf"]
    both = earlier.select(*box, F.lit(True).alias("old")).unionByName(fresh.select(*box, F.lit(False).alias("old")))
    boxes = both.repartition(*FRAME_KEY).groupBy(*FRAME_KEY, "box_idx").agg(
        F.first("cls").alias("cls"), F.first("conf").alias("conf"), F.bool_or("old").alias("old")
    )
    new = F.when(~F.col("old"), F.col("conf"))
    per_frame = boxes.groupBy(*FRAME_KEY, "cls").agg(
        F.count_if(~F.col("old")).alias("n"), F.bool_or("old").alias("shown"), F.sum(new).alias("conf_sum"), F.count(new).alias("conf_n")
    )
    return per_frame.where(F.col("n") > 0).groupBy("stream_id", "cls").agg(
        F.sum("n").alias("n_boxes"), F.count_if(~F.col("shown")).alias("n_frames"), F.sum("conf_sum").alias("conf_sum"), F.sum("conf_n").alias("conf_n")
    )


def validated_detections(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Distinct boxes with their frame's capture time; ``known_frame`` marks boxes whose frame exists.

    One pass serves both the cleaned log and the quarantine of boxes of
    unknown frames (write it partitioned by ``known_frame``).
    """
    times = frames.select(*FRAME_KEY, "captured_at").dropDuplicates(FRAME_KEY)
    joined = distinct_boxes(detections).join(times, FRAME_KEY, "left")
    return joined.select(
        "stream_id", "frame_no", "box_idx", "cls", "conf", "x1", "y1", "x2", "y2", "written_at", "captured_at",
        (F.unix_micros("written_at") - F.unix_micros("captured_at")).alias("delay_us"),
        F.col("captured_at").isNotNull().alias("known_frame"),
    )
