import datetime as dt
import os

from railbird.operators.hands import actions_and_rejects
from railbird.operators.manifest import diff_manifest
from railbird.plans import ingest
from railbird.schemas import ACTIONS, HAND_REJECTS, LISTING
from railbird.sources.files import read_history_dir
from hands_fixtures import EDGES, GOLDEN

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def test_statuses(spark):
    listing = spark.createDataFrame([("a", 1, T0), ("b", 2, T0), ("c", 3, T1), ("n", 4, T0)], LISTING)
    manifest = spark.createDataFrame([("a", 1, T0), ("b", 1, T0), ("c", 3, T0), ("g", 9, T0)], LISTING)
    got = {r.path: (r.status, r.length) for r in diff_manifest(listing, manifest).collect()}
    assert got == {"a": ("same", 1), "b": ("changed", 2), "c": ("changed", 3), "n": ("new", 4), "g": ("gone", None)}


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string, length long, modification_time timestamp")


def test_refresh_rebuilds_only_on_change_and_writes_manifest_last(spark, tmp_out):
    paths = ingest.TablePaths.under(tmp_out)
    v1 = _files(spark, [("a.txt", GOLDEN, 10, T0)])
    assert ingest.refresh_action_table(spark, v1, paths) is True
    assert spark.read.parquet(paths.actions).count() == 13
    assert ingest.refresh_action_table(spark, v1, paths) is False
    v2 = _files(spark, [("a.txt", GOLDEN, 10, T0), ("b.txt", EDGES, 20, T1)])
    assert ingest.refresh_action_table(spark, v2, paths) is True
    assert spark.read.parquet(paths.actions).count() == 23
    assert sorted(r.path for r in spark.read.parquet(paths.manifest).collect()) == ["a.txt", "b.txt"]


def test_upsert_equals_full_rebuild(spark, tmp_out):
    old = ingest.TablePaths.under(f"{tmp_out}/v1")
    v1 = _files(spark, [("a.txt", GOLDEN, 10, T0), ("gone.txt", EDGES, 20, T0), ("e.txt", EDGES, 20, T0)])
    ingest.refresh_action_table(spark, v1, old)
    v2 = _files(spark, [("a.txt", GOLDEN, 10, T0), ("e.txt", GOLDEN, 21, T1), ("new.txt", EDGES, 5, T1)])
    new = ingest.TablePaths.under(f"{tmp_out}/v2")
    counts = ingest.upsert_changed_files(spark, v2, old, new)
    assert counts == {"same": 1, "changed": 1, "new": 1, "gone": 1}
    full = ingest.TablePaths.under(f"{tmp_out}/full")
    ingest.ingest_histories(v2, full)
    a, b = spark.read.parquet(new.actions), spark.read.parquet(full.actions)
    assert a.count() == b.count() == 13 + 13 + 10
    assert a.exceptAll(b).count() == 0


def test_upsert_of_a_folder_opens_only_new_and_changed_files(spark, tmp_out):
    folder = f"{tmp_out}/in"
    os.mkdir(folder)

    def put(name, text, modified):
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
        os.utime(f"{folder}/{name}", (modified, modified))

    put("a b.txt", GOLDEN, 1_700_000_000)
    put("e.txt", EDGES, 1_700_000_000)
    old, new = ingest.TablePaths.under(f"{tmp_out}/v1"), ingest.TablePaths.under(f"{tmp_out}/v2")
    assert ingest.refresh_action_table(spark, read_history_dir(spark, folder), old) is True

    put("e.txt", GOLDEN, 1_700_000_500)
    put("new.txt", EDGES, 1_700_000_900)
    files = read_history_dir(spark, folder)
    opened = ingest.modified_within(files, files.where("path like '%e.txt' or path like '%new.txt'"))
    assert sorted(os.path.basename(r.path) for r in opened.collect()) == ["e.txt", "new.txt"]
    assert ingest.upsert_changed_files(spark, files, old, new) == {"same": 1, "changed": 1, "new": 1}
    rows = spark.read.parquet(new.actions).groupBy("path").count().collect()
    assert {os.path.basename(r.path): r["count"] for r in rows} == {"a b.txt": 13, "e.txt": 13, "new.txt": 10}
    assert ingest.refresh_action_table(spark, files, new) is False


def test_one_pass_writes_both_tables_even_if_one_has_no_rows(spark, tmp_out):
    good, bad = _files(spark, [("a.txt", GOLDEN, 1, T0)]), _files(spark, [("b.txt", "not a hand\nat all", 1, T0)])
    for i, (files, n_actions, rejects) in enumerate([(good, 13, []), (bad, 0, [("b.txt", "hand_id", "not a hand")]), (good.limit(0), 0, [])]):
        paths = ingest.TablePaths.under(f"{tmp_out}/{i}")
        for _ in range(2):  # a repeated run replaces its rows
            ingest.write_hands(actions_and_rejects(files), paths, batch_id=3)
        assert spark.read.schema(ACTIONS).parquet(paths.actions).count() == n_actions
        found = spark.read.schema(HAND_REJECTS).parquet(paths.rejects).select("path", "reason", "first_line").collect()
        assert [tuple(r) for r in found] == rejects
