"""A ledger folder that takes one batch at a time and commits each batch as one unit.

Layout under the store folder (all Parquet, written with the DataFrame writer):

* ``<table>/load_batch=<n>/`` holds batch ``n``'s rows of ``table``;
* ``_progress/load_batch=<n>/part=<table>/`` marks that batch ``n`` finished writing ``table``;
* ``_commits/load_batch=<n>/`` marks that batch ``n`` is complete.

A batch writes its parts in order, recording each finished part, then commits.  Readers
see committed batches only, so a header written without its lines is never visible.  A
batch that stopped partway is retried with the same number: finished parts are skipped,
the rest are rewritten whole (a part folder is overwritten, never appended to).  Row ids
are derived from the data, so a rewritten part holds exactly the rows of the first try.

The store never deletes anything outside the part folder it is rewriting.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


PROGRESS = "_progress"
COMMITS = "_commits"
# Spark's conditions for a missing folder, and for one whose first write stopped before any file was in place.
NEVER_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class LedgerStore:
    """Batch-committed ledger tables under one folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folder(self, name: str, batch: int | None = None) -> str:
        base = f"{self.path}/{name}"
        return base if batch is None else f"{base}/load_batch={int(batch)}"

    def _read(self, folder: str, base: str | None = None) -> DataFrame | None:
        reader = self.spark.read if base is None else self.spark.read.option("basePath", base)
        try:
            return reader.parquet(folder)
        except AnalysisException as error:
            if error.getCondition() not in NEVER_WRITTEN:
                raise
            return None

    # -- progress -----------------------------------------------------------------------

    def is_committed(self, batch: int) -> bool:
        marker = self._read(self._folder(COMMITS, batch))
        return marker is not None and marker.limit(1).count() > 0

    def finished_parts(self, batch: int) -> set[str]:
        """Parts of ``batch`` already written in full (a handful of marker rows)."""
        marks = self._read(self._folder(PROGRESS, batch))
        if marks is None:
            return set()
        return {r["part"] for r in marks.select("part").distinct().collect()}

    def _mark(self, folder: str, **cols) -> None:
        row = self.spark.range(1).select(*[F.lit(v).alias(k) for k, v in cols.items()])
        row.write.mode("overwrite").parquet(folder)

    def write_part(self, batch: int, name: str, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch``'s rows of table ``name``, replacing a partial earlier try."""
        df.write.mode("overwrite").parquet(self._folder(name, batch))
        self._mark(f"{self._folder(PROGRESS, batch)}/part={name}", done=True)

    def commit(self, batch: int) -> None:
        self._mark(self._folder(COMMITS, batch), committed=True)

    # -- reading ------------------------------------------------------------------------

    def committed_batches(self) -> DataFrame:
        marks = self._read(self._folder(COMMITS), base=self._folder(COMMITS))
        if marks is None:
            return self.spark.createDataFrame([], "load_batch bigint")
        return marks.select(F.col("load_batch").cast("bigint").alias("load_batch")).distinct()

    def read_part(self, batch: int, name: str) -> DataFrame | None:
        """Rows of one batch's part, committed or not (used when resuming that batch)."""
        return self._read(self._folder(name, batch))

    def read(self, name: str) -> DataFrame | None:
        """Committed rows of table ``name`` with their ``load_batch``, or None when it was never written.

        The list of committed batches has one row per batch.
        """
        df = self._read(self._folder(name), base=self._folder(name))
        if df is None:
            return None
        df = df.withColumn("load_batch", F.col("load_batch").cast("bigint"))
        return df.join(self.committed_batches(), "load_batch", "left_semi")
