"""Reading the document tables, and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and return.
#: ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with null texts as empty ones; other columns are left behind at the scan."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_chunks(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts in chunks of about ``max_bytes`` of text (one longer document is a chunk of its own)."""
    ids: list = []
    parts: list[bytes] = []
    held = 0
    for batch in batches:
        numbers, column = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
        for number, value in zip(numbers, column, strict=True):
            data = value.as_py()
            if ids and held + len(data) > max_bytes:
                yield ids, parts
                ids, parts, held = [], [], 0
            ids.append(number)
            parts.append(data)
            held += len(data)
    if ids:
        yield ids, parts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``[start, start + length)``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def keep_rows(docs: DataFrame, make_test: Callable[[], Callable[[bytes], bool]]) -> DataFrame:
    """The rows of ``docs`` whose whole UTF-8 text passes the test, with all their columns.

    ``make_test`` runs once per task.  Rows are tested where they are read, so nothing is shuffled or joined back.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    place = [c.lower() for c in docs.columns].index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in batches:
            found = batch.column(0).field(place).cast(pa.binary())
            yield batch.filter(pa.array([test(t.as_py() or b"") for t in found], pa.bool_()))

    return rows.mapInArrow(keep, rows.schema).select("row.*")
