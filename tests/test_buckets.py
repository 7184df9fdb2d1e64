"""Updates in place equal a full ingest and leave other buckets alone."""

import datetime as dt
import os

from hands_fixtures import EDGES, GOLDEN

from railbird.operators import hands as H
from railbird.plans import ingest
from railbird.plans.buckets import read_buckets, update_buckets
from railbird.schemas import ACTION_COLUMNS, HAND_REJECTS

FILES = "path string, text string, length long, modification_time timestamp"


def stored_files(paths):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for p in (paths.actions, paths.rejects) for d, _, fs in os.walk(p) for f in fs if f.endswith(".parquet")}


def bucket_of(file):
    return next(part for part in file.split("/") if part.startswith("bucket="))


def test_updates_replace_only_buckets_with_differences(spark, tmp_out):
    paths, start = ingest.TablePaths.under(tmp_out), dt.datetime(2024, 1, 1)
    texts = [GOLDEN, EDGES, "no hand", GOLDEN + "\n\n\n" + EDGES]
    folder = {f"f {i}.txt": (texts[i % 4], 10, start + dt.timedelta(days=i)) for i in range(24)}

    def update():
        files = spark.createDataFrame([(name, *rest) for name, rest in folder.items()], FILES)
        counts = update_buckets(spark, files, paths, digits=1)
        for path, schema, parse in ((paths.actions, None, H.action_table), (paths.rejects, HAND_REJECTS, H.hand_rejects)):
            found = read_buckets(spark, path, *([schema] if schema else []))
            expected = parse(files).select(*(schema.fieldNames() if schema else ACTION_COLUMNS))
            assert found.exceptAll(expected).count() == 0 and found.count() == expected.count()
        return counts

    assert update() == {"new": 24}
    before = stored_files(paths)
    assert update() == {"same": 24}
    assert stored_files(paths) == before

    folder["f 3.txt"] = (EDGES, 11, dt.datetime(2025, 1, 1))
    del folder["f 5.txt"]
    folder["g.txt"] = (GOLDEN, 5, dt.datetime(2020, 1, 1))
    assert update() == {"same": 22, "changed": 1, "gone": 1, "new": 1}
    after = stored_files(paths)
    changed = {bucket_of(f) for f in before.keys() ^ after.keys()}
    assert 1 <= len(changed) <= 3 and all(after[f] == t for f, t in before.items() if bucket_of(f) not in changed)

    folder.clear()
    folder["z.txt"] = (EDGES, 1, start)
    assert update() == {"gone": 24, "new": 1}


def test_spans_of_modification_times(spark):
    times = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)]
    files = spark.createDataFrame([(str(i), "", 1, t) for i, t in enumerate([*times, dt.datetime(2024, 3, 1), dt.datetime(2024, 1, 2)])], FILES)
    wanted = files.where("path < '4'")
    paths = lambda n: sorted(r.path for r in ingest.modified_within(files, wanted, n).collect())
    assert paths(100) == ["0", "1", "2", "3"]
    assert paths(3) == ["0", "1", "2", "3", "5"]
    assert paths(1) == ["0", "1", "2", "3", "4", "5"]
    assert ingest.modified_within(files, wanted.limit(0)).count() == 0
