"""Invoice files and archives: which files to read, and XML payloads inside nested ZIPs.

Files arrive as rows of (file_id, tenant_id, path, modification_time, length, content), as
``upload_folders`` reads them.  Loose XML
files pass through as payloads without leaving the JVM.  ZIP archives are opened in Python
(``zipfile``) inside ``mapInArrow``, one archive at a time, and members are emitted in
Arrow batches of bounded size, so no task holds more than one archive plus one batch.
"""

from __future__ import annotations

import shutil
import sys
import tempfile
import zipfile
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's archive walker to Python workers by value, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ARCHIVE_LEVEL = 5
BATCH_BYTES = 32 * 1024 * 1024
MEMBER_BYTES_IN_MEMORY = 8 * 1024 * 1024

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def scan_files(files: DataFrame) -> DataFrame:
    """Files ingestion must read: ``.xml`` and ``.zip`` in any letter case, with their kind.

    Other files (PDF and the like) are left out; empty files and names starting with ``_``
    or ``.`` are kept, so a run accounts for them.  ``length`` is the byte count the file
    listing recorded, so listing files never reads their content.
    """
    lower = F.lower(F.col("path"))
    kind = F.when(lower.endswith(".xml"), F.lit("xml")).when(lower.endswith(".zip"), F.lit("zip"))
    return (files.select("file_id", "tenant_id", F.col("path").alias("source_name"), kind.alias("kind"),
                         F.col("length").cast("bigint").alias("length"), "modification_time", "content")
            .filter(F.col("kind").isNotNull()))


def _walk_archive(data: BinaryIO, name: str, level: int):
    """Yield (source_name, depth, status, content) for an archive at ``level`` and everything inside it.

    Archives inside are unpacked to a temporary file of the task once they are large, so only one member is in memory at a time.
    """
    if level > MAX_ARCHIVE_LEVEL:
        yield name, level, "too_deep", None
        return
    try:
        archive = zipfile.ZipFile(data)
        members = archive.infolist()
    except Exception:
        yield name, level, "unreadable", None
        return
    for info in members:
        if info.is_dir():
            continue
        lower = info.filename.lower()
        child = f"{name}::{info.filename}"
        if lower.endswith(".zip"):
            if level + 1 > MAX_ARCHIVE_LEVEL:
                yield child, level + 1, "too_deep", None
                continue
            with tempfile.SpooledTemporaryFile(MEMBER_BYTES_IN_MEMORY) as inner:
                try:
                    with archive.open(info) as packed:
                        shutil.copyfileobj(packed, inner)
                except Exception:
                    yield child, level + 1, "unreadable", None
                    continue
                yield from _walk_archive(inner, child, level + 1)
        elif lower.endswith(".xml"):
            try:
                content = archive.read(info)
            except Exception:
                yield child, level, "unreadable", None
                continue
            yield child, level, "ok", content


def _expand_batches(batches):
    """mapInArrow body: expand each archive row into member rows, in batches of bounded bytes."""
    out = {f.name: [] for f in PAYLOAD_SCHEMA.fields}
    held = 0

    def flush():
        nonlocal out, held
        batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
        out = {f.name: [] for f in PAYLOAD_SCHEMA.fields}
        held = 0
        return batch

    for batch in batches:
        cols = batch.drop_columns(["content"]).to_pydict()
        for i, packed in enumerate(batch.column("content")):
            data = pa.BufferReader(packed.as_buffer() if packed.is_valid else b"")  # without a copy of the archive
            for name, depth, status, content in _walk_archive(data, cols["source_name"][i], 1):
                out["file_id"].append(cols["file_id"][i])
                out["tenant_id"].append(cols["tenant_id"][i])
                out["modification_time"].append(cols["modification_time"][i])
                out["source_name"].append(name)
                out["depth"].append(depth)
                out["status"].append(status)
                out["bytes"].append(len(content) if content is not None else None)
                out["content"].append(content)
                held += len(content) if content is not None else 0
                if held >= BATCH_BYTES:
                    yield flush()
    if out["file_id"]:
        yield flush()


_ARROW_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("tenant_id", pa.string()), ("source_name", pa.string()),
    ("modification_time", pa.timestamp("us", tz="UTC")), ("depth", pa.int32()), ("status", pa.string()),
    ("bytes", pa.int64()), ("content", pa.binary()),
])


def expand_archives(scanned: DataFrame) -> DataFrame:
    """XML payloads of loose files (depth 0) and of ZIP members up to five archive levels.

    A member of a level-k archive has depth k; ``::`` joins the outer path and member
    names.  Archives beyond level 5 give one ``too_deep`` row and are not opened; an
    archive that cannot be opened gives one ``unreadable`` row while its readable siblings
    still expand.  ``bytes`` is null unless the payload is ``ok``.
    """
    cols = ["file_id", "tenant_id", "source_name", "modification_time"]
    loose = scanned.filter(F.col("kind") == "xml").select(
        *cols, F.lit(0).alias("depth"), F.lit("ok").alias("status"),
        F.length("content").cast("bigint").alias("bytes"), "content")
    archives = scanned.filter(F.col("kind") == "zip").select(*cols, "content")
    members = archives.mapInArrow(_expand_batches, PAYLOAD_SCHEMA)
    return loose.unionByName(members)
