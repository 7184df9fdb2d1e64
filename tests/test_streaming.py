import os

from railbird.operators import hands as H
from railbird.operators import tracking as TR
from railbird.plans.ingest import OPEN_WRITERS, TablePaths, write_hands
from railbird.schemas import ACTIONS
from railbird.sources.files import read_history_dir
from railbird.streaming import jobs as J
from hands_fixtures import EDGES, GOLDEN


def test_text_file_stream_equals_batch_across_a_restart(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    paths = TablePaths.under(os.path.join(tmp_out, "out"))
    ckpt = os.path.join(tmp_out, "ckpt")
    with open(os.path.join(landing, "one $ file's.txt"), "w", newline="") as fh:
        fh.write(GOLDEN.replace("\n", "\r\n"))
    J.start_history_ingest(J.history_file_stream(spark, landing), paths, ckpt).awaitTermination()
    with open(os.path.join(landing, "two.txt"), "w") as fh:
        fh.write(EDGES)
    J.start_history_ingest(J.history_file_stream(spark, landing), paths, ckpt).awaitTermination()
    J.start_history_ingest(J.history_file_stream(spark, landing), paths, ckpt).awaitTermination()
    streamed = J.read_batches(spark, paths.actions, ACTIONS)
    batch = H.action_table(read_history_dir(spark, landing))
    assert streamed.count() == 13 + 10
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_hands_are_written_without_sorting_them_first(spark, tmp_out):
    """A task that may write to both tables side by side need not hold and sort its rows."""
    from pyspark import TaskContext
    from pyspark.sql import functions as F

    files = spark.createDataFrame([("a", GOLDEN), ("b", EDGES)], "path string, text string")
    allowed = F.udf(lambda _: TaskContext.get().getLocalProperty(OPEN_WRITERS), "string")
    before = spark.conf.get(OPEN_WRITERS)
    for batch in (None, 3):
        paths = TablePaths.under(f"{tmp_out}/{batch}")
        write_hands(H.actions_and_rejects(files).withColumn("action", allowed("action")), paths, batch)
        assert {row["action"] for row in spark.read.parquet(paths.actions).select("action").collect()} == {"2"}
        assert spark.read.parquet(paths.actions).count() == H.action_table(files).count()
    assert spark.conf.get(OPEN_WRITERS) == before


def test_statistics_stream_by_deltas_equals_batch(spark, tmp_out):
    from pyspark.sql import functions as F

    from railbird.operators import stats as S

    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    paths = TablePaths.under(os.path.join(tmp_out, "out"))
    stats_root = os.path.join(tmp_out, "stats")
    ckpt = os.path.join(tmp_out, "ckpt")
    # The same hand arrives again in a later file, this time cut before the showdown.
    cut = GOLDEN[: GOLDEN.index("*** SHOWDOWN ***")]
    for name, text in [("a.txt", cut), ("b.txt", EDGES), ("c.txt", GOLDEN)]:
        with open(os.path.join(landing, name), "w") as fh:
            fh.write(text)
        stream = J.history_file_stream(spark, landing, max_files_per_trigger=1)
        J.start_statistics_stream(stream, paths, os.path.join(tmp_out, "facts"), stats_root, ckpt).awaitTermination()
    stages, streets = J.latest_statistics(spark, stats_root)
    files = read_history_dir(spark, landing)
    actions = H.action_table(files)

    def r(df):
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    want_streets = S.by_stage(actions).select(*streets.columns)
    want_stages = S.stages_reached(S.player_hand_facts(actions)).select(*stages.columns)
    for got, want in [(streets, want_streets), (stages, want_stages)]:
        assert got.count() == want.count()
        assert r(got).exceptAll(r(want)).count() == 0
    rex = streets.where("player = 'rex' and stage = 'turn'").first()
    assert rex.n_hands == 1 and rex.n_bets == 2 and rex.n_bets_won == 2


def test_statistics_stream_puts_touched_hands_together_once(spark, tmp_out, monkeypatch):
    """Both statistics are rolled up from saved rows, not each from the facts of all touched hands again."""
    from railbird.operators import stats as S

    plans = []
    for name in ("by_stage_from", "player_hand_facts_from"):
        def roll_up(marked, usual=getattr(S, name)):
            plans.append(marked._jdf.queryExecution().optimizedPlan().toString())
            return usual(marked)
        monkeypatch.setattr(S, name, roll_up)
    os.makedirs(f"{tmp_out}/landing")
    with open(f"{tmp_out}/landing/a.txt", "w") as file:
        file.write(GOLDEN)
    stream, paths = J.history_file_stream(spark, f"{tmp_out}/landing"), TablePaths.under(f"{tmp_out}/out")
    J.start_statistics_stream(stream, paths, f"{tmp_out}/facts", f"{tmp_out}/stats", f"{tmp_out}/ckpt").awaitTermination()
    assert len(plans) == 4 and not any("Window" in plan or "Join" in plan for plan in plans)


def test_class_counts_by_additions_equal_batch(spark, tmp_out):
    """Boxes made up for the test: copies within a batch and across batches, late ones, and far apart frames."""
    schema = "stream_id long, frame_no long, box_idx int, cls int, conf double"
    waves = [
        [(1, 5, 0, 13, 0.5), (1, 5, 0, 13, 0.5), (1, 5, 1, 2, None), (1, 9000, 0, 13, 0.25), (2, 5, 0, 13, 0.75)],
        [(1, 5, 0, 13, 0.5), (1, 5, 2, 13, 1.0), (1, 4, 0, 2, None), (2, 5, 1, 7, 0.5), (1, 9000, 0, 13, 0.25)],
        [(1, 5, 2, 13, 1.0)],
        [(3, 1, 0, 99, 0.5), (2, 5, 2, 7, None), (1, 5, 3, 2, 0.125)],
    ]
    classes = spark.createDataFrame([(13, "table"), (2, "card"), (7, "chip")], "cls int, label string")
    landing, counts = f"{tmp_out}/landing", f"{tmp_out}/counts"
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        source = J.table_stream(spark, landing, spark.createDataFrame([], schema).schema)
        J.start_class_count_stream(source, classes, f"{tmp_out}/boxes", counts, f"{tmp_out}/ckpt").awaitTermination()
        want = TR.detection_class_counts(spark.createDataFrame([row for wave in waves[: i + 1] for row in wave], schema), classes)
        found = J.latest_class_counts(spark, counts)
        assert found.columns == want.columns and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    # A version that is still being written is not read.
    os.makedirs(f"{counts}/batch=77")
    assert J.latest_class_counts(spark, counts).count() == found.count()
