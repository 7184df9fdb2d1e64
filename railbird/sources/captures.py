"""Folders of screen captures, whose names hold a time of day such as ``capture_2024-05-12:23-13-25.png``.

Spark's own file sources cannot open names with ``:``.  This source lists and reads the files through Arrow's file
systems, which take such names: local and mounted folders, and ``hdfs://``, ``s3://`` and ``gs://`` addresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

CAPTURES = "path string, length long, modification_time timestamp, content binary"
SCHEMA = pa.schema([("path", pa.string()), ("length", pa.int64()), ("modification_time", pa.timestamp("us", "UTC")), ("content", pa.binary())])


@dataclass
class Files(InputPartition):
    """Some files of a folder, read by one task."""

    listed: list[tuple]


class CaptureReader(DataSourceReader):
    def __init__(self, directory: str, task_bytes: int):
        self.directory, self.task_bytes = directory, task_bytes

    def partitions(self) -> list[Files]:
        """Files in order of their paths, cut into parts of about ``task_bytes``."""
        system, root = fs.FileSystem.from_uri(self.directory)
        parts, size = [Files([])], 0
        for info in sorted(system.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda i: i.path):
            if info.type != fs.FileType.File:
                continue
            if parts[-1].listed and size + info.size > self.task_bytes:
                parts.append(Files([]))
                size = 0
            parts[-1].listed.append((info.path, info.size, info.mtime))
            size += info.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.directory)
        for path, length, modified in partition.listed:
            with system.open_input_stream(path) as file:
                yield pa.RecordBatch.from_pylist([{"path": path, "length": length, "modification_time": modified, "content": file.read()}], SCHEMA)


class CaptureFolder(DataSource):
    """``spark.read.format("captures").load(directory)``: one row per file, whatever its name.

    The option ``taskBytes`` sets how much one task reads, 32 MB by default.
    """

    @classmethod
    def name(cls) -> str:
        return "captures"

    def schema(self) -> str:
        return CAPTURES

    def reader(self, schema) -> CaptureReader:
        return CaptureReader(self.options["path"], int(self.options.get("taskBytes", 32 << 20)))


def read_capture_dir(spark: SparkSession, directory: str, task_bytes: int = 32 << 20) -> DataFrame:
    """All files under ``directory`` as ``(path, length, modification_time, content)``."""
    spark.dataSource.register(CaptureFolder)
    return spark.read.format("captures").option("taskBytes", task_bytes).load(directory)
