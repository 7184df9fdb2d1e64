"""Model calls as table jobs.

The caller supplies the model as a factory: a function of no arguments that
returns a function from request text to reply text.  The factory is called
once per partition inside the executors, so a client or model is built once
per task, not once per row.  No model or client ships with the library.

Requests are keyed by a digest of their text and deduplicated before any call,
so identical requests are answered once and every copy gets the same reply.
A call that raises gives a NULL reply and the job goes on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.operators import replies as RP
from railbird.session import scratch_path
from railbird.sources.tables import save_once

Model = Callable[[str], str]
ModelFactory = Callable[[], Model]

#: Image bytes to boxes in order, each (cls, conf, x1, y1, x2, y2).
Detector = Callable[[bytes], Iterable[tuple]]
DetectorFactory = Callable[[], Detector]

DATA_URI_PREFIX = "data:image/png;base64,"
PLACEHOLDER = re.compile(r"\{(\w+)\}")


def is_png_name(path: Column) -> Column:
    """True when the file name has an extension and it is exactly ``png``."""
    name = F.substring_index(path, "/", -1)
    return F.contains(name, F.lit(".")) & (F.substring_index(name, ".", -1) == "png")


def png_screenshots(screenshots: DataFrame) -> DataFrame:
    return screenshots.where(is_png_name(F.col("path")))


def image_data_uri(content: Column) -> Column:
    """``data:image/png;base64,`` and the padded base64 of the bytes, unwrapped."""
    b64 = F.base64(content)
    return F.concat(F.lit(DATA_URI_PREFIX), F.replace(F.replace(b64, F.lit("\r\n"), F.lit("")), F.lit("\n"), F.lit("")))


def message(prompt: Column, image: Column | None = None) -> Column:
    """A user message as JSON text: a text part and, optionally, an image part.

    Both parts share one struct type; NULL fields are left out of the JSON.
    """

    def part(kind: str, text: Column | None, url: Column | None) -> Column:
        null = F.lit(None).cast("string")
        return F.struct(
            F.lit(kind).alias("type"),
            (null if text is None else text).alias("text"),
            F.when(F.lit(url is not None), F.struct((null if url is None else url).alias("url"))).alias("image_url"),
        )

    parts = [part("text", prompt, None)]
    if image is not None:
        parts.append(part("image_url", None, image))
    return F.to_json(F.array(*parts), {"ignoreNullFields": "true"})


def template_body(templates: DataFrame, name: str) -> Column:
    """The body of the named template as a scalar subquery (no join)."""
    return templates.where(F.col("name") == name).select("body").scalar()


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Replace ``{name}`` placeholders in one pass; values are never re-scanned.

    Placeholders without a value stay as written, so braces inside values or
    unknown names are left alone.
    """
    parts: list[Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(template):
        if m.group(1) not in values:
            continue
        parts.append(F.lit(template[pos : m.start()]))
        parts.append(values[m.group(1)].cast("string"))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def build_requests(screenshots: DataFrame, templates: DataFrame, template: str = "describe_table") -> DataFrame:
    """One describe request per png screenshot with a hero: prompt and image in one message."""
    shots = png_screenshots(screenshots).where(F.col("hero").isNotNull())
    prompt = F.replace(template_body(templates, template), F.lit("{hero}"), F.col("hero"))
    return shots.select(
        "shot_id",
        prompt.alias("prompt"),
        message(prompt, image_data_uri(F.col("content"))).alias("request"),
    )


def _call_all(
    model_factory: ModelFactory, concurrency: int = 1
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        model = model_factory()

        def one(text):
            if text is None:
                return None
            try:
                out = model(text)
            except Exception:
                return None
            return None if out is None else str(out)

        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for pdf in batches:
                texts = list(pdf["request"])
                replies = list(pool.map(one, texts)) if pool else [one(t) for t in texts]
                yield pd.DataFrame({"request_key": pdf["request_key"], "reply": replies})
        finally:
            if pool:
                pool.shutdown()

    return run


def answer(
    requests: DataFrame, text_col: str, model_factory: ModelFactory, concurrency: int = 1, tasks: int | None = None
) -> DataFrame:
    """Map each distinct text of ``text_col`` to the model's reply: ``(request_key, reply)``.

    ``request_key`` is the SHA-256 of the text; the distinct step shuffles keys
    and texts once, then calls run in ``tasks`` parallel tasks (by default one
    per core), and with ``concurrency`` > 1 also on that many threads per task
    (for hosted models whose calls wait on the network).  The replies are saved
    to the shared checkpoint folder and read back, so each text is sent once
    and later steps, or repeated ones, see the same reply.
    """
    distinct = (
        requests.where(F.col(text_col).isNotNull())
        .select(F.sha2(F.col(text_col), 256).alias("request_key"), F.col(text_col).alias("request"))
        .dropDuplicates(["request_key"])
    )
    spark = requests.sparkSession
    dealt = distinct.repartition(tasks or spark.sparkContext.defaultParallelism, "request_key")
    saved = scratch_path(spark, "replies")
    dealt.mapInPandas(_call_all(model_factory, concurrency), "request_key string, reply string").write.parquet(saved)
    return spark.read.parquet(saved)


def batch_infer(
    requests: DataFrame,
    model_factory: ModelFactory,
    text_col: str = "request",
    concurrency: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Every input row with ``reply``: the model's answer to its text, NULL on failure."""
    replies = answer(requests, text_col, model_factory, concurrency, tasks)
    keyed = requests.withColumn("request_key", F.sha2(F.col(text_col), 256))
    return keyed.join(replies, "request_key", "left").drop("request_key")


def advise(
    inputs: DataFrame,
    replies: DataFrame,
    advice_template: str,
    model_factory: ModelFactory,
    concurrency: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Two chained calls per opponent: describe the situation, then ask for a move.

    ``inputs`` are advice inputs; ``replies`` give the reply text per reply_id.
    The prose before the table-state literal goes to the model as a value; its
    answer and the opponent's counts fill ``advice_template``.  The rows to ask about are saved before the first call,
    so the history behind ``inputs`` is worked through once, not for every call.
    """
    needed = ["user_poker_name", "stage", "player", "play", "seat", "n_plays", "n_raises", "n_wins"]
    complete = inputs.where(F.greatest(*[F.col(c).isNull().cast("int") for c in needed]) == 0)
    texts = replies.select("reply_id", "reply").dropDuplicates(["reply_id"])
    with_prose = save_once(complete.join(texts, "reply_id", "left").withColumn("prose", RP.prose(F.col("reply"))).drop("reply"), "advice-inputs")
    situations = batch_infer(with_prose, model_factory, "prose", concurrency, tasks).withColumnRenamed("reply", "current_situation")
    values = {c: F.col(c) for c in needed}
    values["current_situation"] = F.col("current_situation")
    req = situations.withColumn("advice_request", fill_template(advice_template, values))
    moves = batch_infer(req, model_factory, "advice_request", concurrency, tasks).withColumnRenamed("reply", "optimal_move")
    return moves.select("reply_id", "shot_id", "player", "current_situation", "advice_request", "optimal_move")


BOXES = "shot_id long, box_idx int, cls int, conf double, x1 double, y1 double, x2 double, y2 double, failed int"


def detect_objects(
    images: DataFrame, detector_factory: DetectorFactory, out_path: str, tasks: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run a caller's detector over ``(shot_id, content)``; returns its boxes and the images it failed on.

    Each image is shown to the detector once per successful task: boxes and failures are saved in one pass under
    ``out_path`` and read back.  A call that raises marks only its own image as failed.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for pdf in batches:
            rows = []
            for shot_id, content in zip(pdf["shot_id"], pdf["content"], strict=True):
                try:
                    boxes = [(int(cls), conf, *corners) for cls, conf, *corners in detector(content)]
                    rows += [(shot_id, i, *box, 0) for i, box in enumerate(boxes)]
                except Exception:
                    rows.append((shot_id, *[None] * 7, 1))
            columns = ["shot_id", "box_idx", "cls", "conf", "x1", "y1", "x2", "y2", "failed"]
            yield pd.DataFrame(rows, columns=columns).astype({"box_idx": "Int32", "cls": "Int32"})

    spark = images.sparkSession
    dealt = images.select("shot_id", "content").repartition(tasks or spark.sparkContext.defaultParallelism, "shot_id")
    dealt.mapInPandas(run, BOXES).write.partitionBy("failed").parquet(out_path)
    saved = spark.read.schema(BOXES).parquet(out_path)
    return saved.where("failed = 0").drop("failed"), saved.where("failed = 1").select("shot_id")
