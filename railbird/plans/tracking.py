"""Detection jobs over the stored frames and detections tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import object_tracks as OT
from railbird.operators import tracking as TR
from railbird.session import scratch_path
from railbird.sources.tables import read_table, save_once


def frame_targets(spark: SparkSession, base: str) -> DataFrame:
    """First target boxes with the frame's size and time, saved once: the replay passes over them several times."""
    frames = read_table(spark, base, "frames").dropDuplicates(TR.FRAME_KEY)
    detections = read_table(spark, base, "detections")
    return save_once(TR.first_target_box(frames, detections, keep=("width", "height", "captured_at")), "frame-targets")


def first_target_box(spark: SparkSession, base: str) -> DataFrame:
    return TR.first_target_box(read_table(spark, base, "frames"), read_table(spark, base, "detections"))


def track_roi(spark: SparkSession, base: str) -> DataFrame:
    return TR.track_roi(frame_targets(spark, base)).select(*TR.FRAME_KEY, "misses", "x1", "y1", "x2", "y2")


def roi_resets_per_stream(spark: SparkSession, base: str) -> DataFrame:
    return TR.roi_resets_per_stream(TR.track_roi(frame_targets(spark, base)))


def object_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Every box with the first box of the track that it belongs to."""
    path = scratch_path(spark, "regions")
    track_roi(spark, base).select(*TR.FRAME_KEY, "x1", "y1").write.parquet(path)
    return OT.object_tracks(spark.read.parquet(path), read_table(spark, base, "detections"))


def detection_class_counts(spark: SparkSession, base: str) -> DataFrame:
    return TR.detection_class_counts(read_table(spark, base, "detections"), read_table(spark, base, "detector_classes"))


def write_validated_detections(frames: DataFrame, detections: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned log and the quarantine in one pass; return both as saved.  Either may be empty."""
    checked = TR.validated_detections(frames, detections)
    checked.write.mode("overwrite").partitionBy("known_frame").parquet(out)
    saved = frames.sparkSession.read.schema(checked.schema).parquet(out)
    return saved.where("known_frame").drop("known_frame"), saved.where("not known_frame").drop("known_frame")


def validated_detections(spark: SparkSession, base: str) -> DataFrame:
    """Clean the detection log, quarantining boxes of unknown frames; return the cleaned rows."""
    valid, _ = write_validated_detections(
        read_table(spark, base, "frames"), read_table(spark, base, "detections"), scratch_path(spark, "detections")
    )
    return valid


# Expected results as SQL (DuckDB, tables registered as views under their names), for checks.

FIRST_TARGET_BOX_SQL = """
WITH d AS (SELECT DISTINCT * FROM detections),
agg AS (
  SELECT stream_id, frame_no, count(*) AS n_boxes, min(CASE WHEN cls = 13 THEN box_idx END) AS tb
  FROM d GROUP BY stream_id, frame_no
)
SELECT f.stream_id, f.frame_no, coalesce(a.n_boxes, 0) AS n_boxes, a.tb IS NOT NULL AS hit,
       b.x1 AS bx1, b.y1 AS by1, b.x2 AS bx2, b.y2 AS by2
FROM frames f
LEFT JOIN agg a ON a.stream_id = f.stream_id AND a.frame_no = f.frame_no
LEFT JOIN d b ON b.stream_id = f.stream_id AND b.frame_no = f.frame_no AND b.box_idx = a.tb
"""

# Per-stream windows: misses restart at hits, the corner restarts at reset frames.
TRACK_ROI_SQL = """
WITH t AS (""" + FIRST_TARGET_BOX_SQL + """),
s AS (
  SELECT t.*, f.width, f.height,
         CASE WHEN t.hit THEN 0 ELSE greatest(t.n_boxes, 1) END AS inc,
         sum(CASE WHEN t.hit THEN 1 ELSE 0 END) OVER (PARTITION BY t.stream_id ORDER BY t.frame_no
             ROWS UNBOUNDED PRECEDING) AS hit_epoch
  FROM t JOIN frames f ON f.stream_id = t.stream_id AND f.frame_no = t.frame_no
),
m AS (
  SELECT *, sum(inc) OVER (PARTITION BY stream_id, hit_epoch ORDER BY frame_no ROWS UNBOUNDED PRECEDING) AS misses
  FROM s
),
r AS (
  SELECT *, sum(CASE WHEN misses >= 5 THEN 1 ELSE 0 END) OVER (PARTITION BY stream_id ORDER BY frame_no
             ROWS UNBOUNDED PRECEDING) AS reset_epoch
  FROM m
),
c AS (
  SELECT *,
    sum(CASE WHEN hit THEN bx1 - 2 ELSE 0 END) OVER e AS ox,
    sum(CASE WHEN hit THEN by1 - 2 ELSE 0 END) OVER e AS oy,
    last_value(CASE WHEN hit THEN bx2 - bx1 END IGNORE NULLS) OVER e AS w,
    last_value(CASE WHEN hit THEN by2 - by1 END IGNORE NULLS) OVER e AS h
  FROM r
  WINDOW e AS (PARTITION BY stream_id, reset_epoch ORDER BY frame_no ROWS UNBOUNDED PRECEDING)
)
SELECT stream_id, frame_no, CAST(misses AS BIGINT) AS misses,
  CASE WHEN misses >= 5 OR w IS NULL THEN 0.0 ELSE ox END AS x1,
  CASE WHEN misses >= 5 OR w IS NULL THEN 0.0 ELSE oy END AS y1,
  CASE WHEN misses >= 5 OR w IS NULL THEN CAST(width AS DOUBLE) ELSE ox + w + 3 END AS x2,
  CASE WHEN misses >= 5 OR w IS NULL THEN CAST(height AS DOUBLE) ELSE oy + h + 5 END AS y2
FROM c
"""

ROI_RESETS_PER_STREAM_SQL = """
WITH roi AS (""" + TRACK_ROI_SQL + """),
t AS (""" + FIRST_TARGET_BOX_SQL + """),
j AS (
  SELECT roi.stream_id, roi.frame_no, roi.misses, t.hit,
         lag(roi.misses) OVER (PARTITION BY roi.stream_id ORDER BY roi.frame_no) AS prev
  FROM roi JOIN t ON t.stream_id = roi.stream_id AND t.frame_no = roi.frame_no
)
SELECT stream_id, count(*) AS n_frames, count(*) FILTER (WHERE hit) AS n_hits,
       count(*) FILTER (WHERE misses >= 5) AS n_reset_frames,
       count(*) FILTER (WHERE misses >= 5 AND (prev IS NULL OR prev < 5)) AS n_resets
FROM j GROUP BY stream_id
"""

DETECTION_CLASS_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM detections)
SELECT d.stream_id, d.cls, c.label, count(*) AS n_boxes, count(DISTINCT d.frame_no) AS n_frames,
       avg(d.conf) AS avg_conf
FROM d LEFT JOIN detector_classes c ON c.cls = d.cls
GROUP BY d.stream_id, d.cls, c.label
"""

VALIDATED_DETECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM detections)
SELECT d.stream_id, d.frame_no, d.box_idx, d.cls, d.conf, d.x1, d.y1, d.x2, d.y2, d.written_at, f.captured_at,
       epoch_us(d.written_at) - epoch_us(f.captured_at) AS delay_us
FROM d JOIN frames f ON f.stream_id = d.stream_id AND f.frame_no = d.frame_no
"""
