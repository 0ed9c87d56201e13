"""Upload folders read completely: every file below them, empty and hidden ones included.

Spark's own binary-file reader leaves out empty files and names that start with ``_`` or ``.``, so a
folder read with it cannot be accounted for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Ship this module's reader to Python workers by value, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of files that a task reads, one file after another.
TASK_BYTES = 64 << 20
# What a file counts for besides its bytes, so that many small files spread too.
FILE_BYTES = 256 << 10
# Small files go to Spark together, up to so many bytes or files.
BATCH_BYTES = 4 << 20
BATCH_FILES = 1000
FORMAT = "upload_folders"


@dataclass
class Files(InputPartition):
    """Files that one task reads: path below the root, modification time and length of each."""

    listed: list


class UploadFolders(DataSource):
    """Files of a folder that holds one folder for each tenant; ``content`` is null with the option content=false."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "tenant_id string, path string, modification_time timestamp, length bigint, content binary"

    def reader(self, schema) -> UploadReader:
        return UploadReader(self.options["path"], self.options.get("content", "true") == "true")


class UploadReader(DataSourceReader):
    def __init__(self, root: str, content: bool):
        self.root, self.content = root, content

    def store(self) -> tuple[fs.FileSystem, str]:
        found, root = fs.FileSystem.from_uri(self.root) if "://" in self.root or self.root.startswith("file:") else (fs.LocalFileSystem(), self.root)
        return found, root.rstrip("/") + "/"

    def partitions(self) -> list[Files]:
        store, root = self.store()
        parts, room = [], 0
        for info in store.get_file_info(fs.FileSelector(root, recursive=True)):
            inner = info.path[len(root) :] if info.path.startswith(root) else info.path[len(root) - 1 :]
            if info.type != fs.FileType.File or "/" not in inner:
                continue
            if room <= 0:
                parts.append(Files([]))
                room = TASK_BYTES
            parts[-1].listed.append((inner, info.mtime, info.size))
            room -= FILE_BYTES + (info.size if self.content else 0)
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, root = self.store()
        rows, held = [], 0
        for path, modified, size in partition.listed:
            content = None
            if self.content:
                with store.open_input_stream(root + path) as file:
                    content = file.read()
            rows.append((*path.split("/", 1), modified, size, content))
            held += len(content or b"")
            if held >= BATCH_BYTES or len(rows) >= BATCH_FILES:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"tenant_id": pa.string(), "path": pa.string(), "modification_time": pa.timestamp("us", tz="UTC"), "length": pa.int64(), "content": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def read_upload_folders(spark: SparkSession, root: str, content: bool = True) -> DataFrame:
    """Every file below ``root``/<tenant id>/ as an invoice-file row; paths are relative to the tenant's folder.

    Without ``content`` files are only listed. Files that lie directly in ``root`` belong to no tenant and are left out.
    """
    spark.dataSource.register(UploadFolders)
    rows = spark.read.format(FORMAT).option("content", str(content).lower()).load(root)
    return rows.select(F.xxhash64("tenant_id", "path").alias("file_id"), "*")
