"""Streaming jobs: history ingest, statistics, screenshot descriptions, detections.

Sources are file streams; sinks are ``foreachBatch`` writers that overwrite one
folder per batch id (``batch=<id>``), so a replayed batch replaces its own
output.  Readers of the results read the whole folder and drop ``batch``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from railbird.operators import hands as H
from railbird.operators import inference as I
from railbird.operators import stats as S
from railbird.operators import tracking as TR
from railbird.plans.ingest import TablePaths, write_hands
from railbird.schemas import ACTIONS, BY_STAGE, STAGES_REACHED
from railbird.session import scratch_path
from railbird.sources.files import BINARY_FILES
from railbird.sources.tables import write_table


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All batch folders of a streamed table, without the ``batch`` column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(root)
    return df.drop("batch") if "batch" in df.columns else df


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ------------------------------------------------------------------ sources


def history_file_stream(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``directory`` as ``(path, text)``, each file read whole."""
    reader = spark.readStream.schema(BINARY_FILES).format("binaryFile")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(directory).select("path", F.col("content").cast("string").alias("text"))


def table_stream(spark: SparkSession, directory: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files landing in ``directory``, read with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(directory)


# -------------------------------------------------------------- history ingest


def start_history_ingest(
    files: DataFrame,
    paths: TablePaths,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse arriving files into the action table and quarantine rejected hands.

    Each file is processed once; a restarted stream resumes from the
    checkpoint.  Edits and deletions of processed files are not seen (use the
    batch refresh for those).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_hands(H.actions_and_rejects(batch), paths, batch_id)

    return _run(files.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


# ------------------------------------------------------------------ statistics


STAGE_KEYS = ["player", "max_stage", "seat"]
STAGE_MEASURES = [f.name for f in STAGES_REACHED.fields if f.name not in STAGE_KEYS]
STREET_KEYS = ["player", "seat", "stage"]
STREET_MEASURES = [f.name for f in BY_STAGE.fields if f.name not in STREET_KEYS + ["raises_per_hand", "per_raises_won"]]


def _signed_update(current: DataFrame | None, after: DataFrame, before: DataFrame, keys, measures, count_col):
    """``current + after - before`` per key; keys whose count drops to zero disappear."""
    parts = after.select(*keys, *measures).unionByName(before.select(*keys, *[(-F.col(m)).alias(m) for m in measures]))
    if current is not None:
        parts = parts.unionByName(current.select(*keys, *measures))
    out = parts.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    return out.where(F.col(count_col) != 0)


SLOTS, SLOT_FRAMES, STRETCH_DIGITS = 64, 4096, 4


def _slot(*stretch: Column) -> Column:
    """The slot of a log, out of ``SLOTS``, that holds a stretch of neighbouring rows."""
    return F.pmod(F.xxhash64(*stretch), F.lit(SLOTS)).cast("int")


def _write_slots(rows: DataFrame, path: str) -> None:
    """Write a batch of a log by its column ``slot``.  Slots with many rows are spread over several tasks."""
    writer = rows.hint("rebalance", F.col("slot")).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("slot").parquet(path)


def _latest_version(spark: SparkSession, root: str, below: int, done: str = "_SUCCESS") -> str | None:
    """The folder of the highest batch id below ``below`` under ``root``, if any; ``done`` is the file written last in it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and int(name[6:]) < below and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), done)):
            ids.append(int(name[6:]))
    return batch_path(root, max(ids)) if ids else None


def latest_statistics(spark: SparkSession, stats_root: str) -> tuple[DataFrame, DataFrame]:
    """The current (stages_reached, by_stage) written by :func:`start_statistics_stream`."""
    latest = _latest_version(spark, stats_root, 1 << 62, "by_stage/_SUCCESS")
    if latest is None:
        raise FileNotFoundError(f"no statistics under {stats_root}")
    return (
        spark.read.schema(STAGES_REACHED).parquet(f"{latest}/stages_reached"),
        spark.read.schema(BY_STAGE).parquet(f"{latest}/by_stage"),
    )


def start_statistics_stream(
    files: DataFrame,
    paths: TablePaths,
    facts_root: str,
    stats_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep both statistics tables current as history files arrive, by deltas.

    Per batch: parse the files once and write their action rows; reduce them to
    partial (player, hand_id, seat, stage) facts; read the earlier partial
    facts of only the (player, hand_id) keys this batch touches; compute both
    statistics of those keys before and after adding the batch; and apply the
    difference to the previous version of the statistics.  A hand id arriving
    again in a later file therefore still counts once and can turn into a won
    hand.  Each batch writes a new version under its batch id, so a replayed
    batch rewrites its own version from the same inputs.

    Facts are kept in slots that hold stretches of neighbouring hand ids.  Hands
    are numbered as they are played, so a batch of recent hands reads few slots
    of the earlier facts, however long the history is.  The facts of the touched
    keys are put together and saved once, since both statistics are made of them.
    """
    touched_path = scratch_path(files.sparkSession, "touched-hands")  # each batch replaces the one before

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_hands(H.actions_and_rejects(batch), paths, batch_id)
        actions = spark.read.schema(ACTIONS).parquet(batch_path(paths.actions, batch_id))
        facts = S.player_hand_stage(actions).withColumn("slot", _slot(F.expr(f"substring(hand_id, 1, length(hand_id) - {STRETCH_DIGITS})")))
        _write_slots(facts, batch_path(facts_root, batch_id))

        log = spark.read.schema(T.StructType([*facts.schema, T.StructField("batch", T.LongType())])).parquet(facts_root)
        fresh = log.where(F.col("batch") == batch_id)
        slots = [row["slot"] for row in fresh.select("slot").distinct().collect()]
        touched = fresh.select("player", "hand_id").distinct()
        known = log.where((F.col("batch") < batch_id) & F.col("slot").isin(slots))
        same = known["player"].eqNullSafe(touched["player"]) & known["hand_id"].eqNullSafe(touched["hand_id"])
        earlier = known.join(touched, same, "left_semi")
        before = S.mark_hands(S.merge_player_hand_stage(earlier)).withColumn("added", F.lit(False))
        after = S.mark_hands(S.merge_player_hand_stage(earlier.unionByName(fresh))).withColumn("added", F.lit(True))
        write_table(after.unionByName(before), touched_path)
        marked = spark.read.schema(after.schema).parquet(touched_path)
        before, after = marked.where("not added"), marked.where("added")

        previous = _latest_version(spark, stats_root, batch_id, "by_stage/_SUCCESS")
        cur_stages = cur_streets = None
        if previous is not None:
            cur_stages = spark.read.schema(STAGES_REACHED).parquet(f"{previous}/stages_reached")
            cur_streets = spark.read.schema(BY_STAGE).parquet(f"{previous}/by_stage")
        stages = _signed_update(
            cur_stages,
            S.stages_reached(S.player_hand_facts_from(after)),
            S.stages_reached(S.player_hand_facts_from(before)),
            STAGE_KEYS, STAGE_MEASURES, "stage_reached",
        )
        streets = S.with_raise_ratios(_signed_update(
            cur_streets, S.by_stage_from(after), S.by_stage_from(before), STREET_KEYS, STREET_MEASURES, "n_hands"
        ))
        out = batch_path(stats_root, batch_id)
        write_table(stages.select(*STAGES_REACHED.fieldNames()), f"{out}/stages_reached")
        write_table(streets.select(*BY_STAGE.fieldNames()), f"{out}/by_stage")

    return _run(files.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


# ---------------------------------------------------------------- screenshots


def start_describe_stream(
    shots: DataFrame,
    templates: DataFrame,
    model_factory: I.ModelFactory,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Describe arriving png screenshots with the caller's model; replies saved per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        requests = I.build_requests(batch, templates)
        replies = I.batch_infer(requests, model_factory).join(batch.select("shot_id", "path"), "shot_id")
        write_table(replies.select("shot_id", "path", "reply"), batch_path(out_root, batch_id))

    return _run(shots.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


# ----------------------------------------------------------------- detections


BOX_LOG = "stream_id long, frame_no long, box_idx int, cls int, conf double, slot int, batch long"
CLASS_SUMS = ["n_boxes", "n_frames", "conf_sum", "conf_n"]


def latest_class_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The current counts written by :func:`start_class_count_stream`."""
    latest = _latest_version(spark, counts_root, 1 << 62)
    if latest is None:
        raise FileNotFoundError(f"no class counts under {counts_root}")
    return spark.read.parquet(latest).drop("conf_sum", "conf_n")


def start_class_count_stream(
    detections: DataFrame,
    classes: DataFrame,
    box_log: str,
    counts_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per-stream, per-class detection counts kept current from the detection log, by additions.

    Boxes are logged under their batch id, in slots that hold stretches of neighbouring frames.  A batch reads of the
    earlier log only the slots that it touches itself, to find boxes that are copies of earlier ones and classes that
    their frame has already shown, and adds the rest to the previous counts.  No row is dropped for being late.

    Each batch writes a new version of the counts, which :func:`latest_class_counts` reads, so readers always find a
    whole one, and a replayed batch rewrites its own version from the same inputs.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slot = _slot(F.col("stream_id"), F.floor(F.col("frame_no") / SLOT_FRAMES))
        _write_slots(batch.select("stream_id", "frame_no", "box_idx", "cls", "conf", slot.alias("slot")), batch_path(box_log, batch_id))

        log = spark.read.schema(BOX_LOG).parquet(box_log)
        fresh = log.where(F.col("batch") == batch_id)
        slots = [row["slot"] for row in fresh.select("slot").distinct().collect()]
        frames = fresh.select("stream_id", "frame_no").distinct()
        earlier = log.where((F.col("batch") < batch_id) & F.col("slot").isin(slots))
        same = earlier["stream_id"].eqNullSafe(frames["stream_id"]) & earlier["frame_no"].eqNullSafe(frames["frame_no"])
        added = TR.added_class_sums(earlier.join(frames, same, "left_semi"), fresh)

        previous = _latest_version(spark, counts_root, batch_id)
        if previous is not None:
            added = added.unionByName(spark.read.parquet(previous).select("stream_id", "cls", *CLASS_SUMS))
        sums = added.groupBy("stream_id", "cls").agg(*[F.sum(c).alias(c) for c in CLASS_SUMS])
        counts = TR.with_class_labels(sums.withColumn("avg_conf", F.try_divide("conf_sum", "conf_n")), classes)
        write_table(counts.select("stream_id", "cls", "label", "n_boxes", "n_frames", "avg_conf", "conf_sum", "conf_n"), batch_path(counts_root, batch_id))

    return _run(detections.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


# ------------------------------------------------------------------- tracking

FRAME = ["frame_no", "at", "n_boxes", "hit", "bx1", "by1", "bx2", "by2", "width", "height"]
REGION_STATE = "x1 double, y1 double, x2 double, y2 double, misses long, last_frame_no long, newest double"
STATE_STORE, ROCKSDB = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)
ROI_OUTPUT = (
    "stream_id long, frame_no long, misses long, x1 double, y1 double, x2 double, y2 double, late boolean"
)


class RegionTracker(StatefulProcessor):
    """Replays a recording's frames in order once all that may still come before them has had time to arrive.

    Frames wait in blocks of a quarter of the waiting time, by their time of capture.  A batch rewrites only the blocks
    for which it brings frames, and a recording has few of them, since each call to the state costs some milliseconds.
    """

    def __init__(self, max_misses: int, wait_minutes: float):
        self.max_misses, self.wait, self.block = max_misses, wait_minutes * 60, max(wait_minutes * 15, 1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("region", REGION_STATE)
        self.held = handle.getMapState("held", "block long", "frames binary")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = np.concatenate([pdf[FRAME].astype("float64").to_numpy() for pdf in rows])
        frames = arrived[~np.isnan(arrived[:, 0])]
        times = np.nan_to_num(frames[:, 1])
        blocks = times // self.block
        *region, misses, last, newest = self.state.get() or (None, None, None, None, 0, None, float("-inf"))
        newest = max([newest, *times])
        until = float("inf") if len(frames) < len(arrived) else (newest - self.wait) // self.block

        due = [frames[blocks < until]]
        for at in [at for at in self.held.keys() if at[0] < until]:
            due.append(np.frombuffer(self.held.getValue(at)[0]).reshape(-1, len(FRAME)))
            self.held.removeKey(at)
        for block in np.unique(blocks[blocks >= until]):
            earlier = self.held.getValue((int(block),)) or (b"",)
            self.held.updateValue((int(block),), (earlier[0] + frames[blocks == block].tobytes(),))
        waiting = np.concatenate(due)
        waiting = waiting[np.argsort(waiting[:, 0], kind="stable")]

        out = []
        for frame_no, _, n_boxes, hit, bx1, by1, bx2, by2, width, height in waiting.tolist():
            if last is not None and frame_no <= last:
                out.append((key[0], int(frame_no), None, None, None, None, None, True))
                continue
            x1, y1, x2, y2 = (0.0, 0.0, width, height) if last is None else region
            if hit:
                x1, y1 = x1 + bx1 - 2, y1 + by1 - 2
                x2, y2 = x1 + (bx2 - bx1) + 3, y1 + (by2 - by1) + 5
                misses = 0
            else:
                misses += max(int(n_boxes), 1)
            region = [0.0, 0.0, width, height] if misses >= self.max_misses else [x1, y1, x2, y2]
            last = int(frame_no)
            out.append((key[0], last, misses, *region, False))
        self.state.update((*region, misses, last, float(newest)))
        columns = ["stream_id", "frame_no", "misses", "x1", "y1", "x2", "y2", "late"]
        yield pd.DataFrame(out, columns=columns).astype({"misses": "Int64", "late": "bool"})


def start_roi_stream(
    targets: DataFrame,
    out_root: str,
    late_root: str,
    checkpoint: str,
    max_misses: int = TR.MAX_MISSES,
    wait_minutes: float = 180,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Track the region of interest per recording as per-frame targets arrive, in whatever order.

    ``targets`` are first target boxes with the frame's ``width``, ``height`` and ``captured_at``.  A frame is held until
    one captured ``wait_minutes`` later, or up to a quarter more, has arrived from the same recording, then frames are
    replayed in order.  A frame
    that arrives after later ones were replayed goes to ``late_root`` instead of ``out_root``, so both together hold
    every frame.  A row without ``frame_no`` ends its recording: the frames still held are replayed at once.

    State per recording is the region, the miss count and the frames held.  It lives in RocksDB and the
    checkpoint, so a batch saves what it changed and a restart continues where it stopped.
    """
    timed = targets.withColumn("at", F.unix_micros("captured_at") / 1_000_000)
    tracked = timed.select("stream_id", *FRAME).groupBy("stream_id").transformWithStateInPandas(
        RegionTracker(max_misses, wait_minutes), ROI_OUTPUT, "append", "none"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_table(batch.where("not late").drop("late"), batch_path(out_root, batch_id))
        write_table(batch.where("late").select("stream_id", "frame_no"), batch_path(late_root, batch_id))
        batch.unpersist()

    conf = targets.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it was started with
    try:
        return _run(tracked.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)
    finally:
        conf.set(STATE_STORE, before)
