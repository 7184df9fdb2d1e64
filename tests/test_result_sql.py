import datetime as dt
import math

import duckdb
import pytest

from railbird.plans import advice, histories, tracking

TABLES = ["hand_files", "file_manifest", "screenshots", "table_replies", "frames", "detections",
          "prompt_templates", "detector_classes"]

CASES = [
    ("diff_manifest", histories.diff_manifest, histories.DIFF_MANIFEST_SQL),
    ("read_screenshots", advice.read_screenshots, advice.READ_SCREENSHOTS_SQL),
    ("latest_replies", advice.latest_replies, advice.LATEST_REPLIES_SQL),
    ("first_target_box", tracking.first_target_box, tracking.FIRST_TARGET_BOX_SQL),
    ("track_roi", tracking.track_roi, tracking.TRACK_ROI_SQL),
    ("roi_resets_per_stream", tracking.roi_resets_per_stream, tracking.ROI_RESETS_PER_STREAM_SQL),
    ("detection_class_counts", tracking.detection_class_counts, tracking.DETECTION_CLASS_COUNTS_SQL),
    ("validated_detections", tracking.validated_detections, tracking.VALIDATED_DETECTIONS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_result_sql(spark, data_dir, sf, name, query, sql):
    base = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=key)
    got = sorted((tuple(norm(v) for v in r) for r in query(spark, base).select(*cols).collect()), key=key)
    assert len(got) == len(expected)
    assert got == expected
