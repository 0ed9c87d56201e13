"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables are catalogues; they are broadcast only after their size is checked.
BROADCAST_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def catalogue(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a catalogue that a non-equi join scans for every row; fail when it is not small.

    Such a join is only sound against a bounded dimension, so a larger input is an error
    rather than a nested-loop join over two large sides.
    """
    n = df.limit(limit + 1).count()
    if n > limit:
        raise ValueError(f"catalogue has more than {limit} rows")
    return F.broadcast(df)
