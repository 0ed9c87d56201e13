"""Session helpers: local sessions for tests and tools, and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "facturalake") -> SparkSession:
    """A local session with adaptive execution and no web UI, for tests and tools."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it when the session has none.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh folder under /tmp.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="facturalake-ckpt-", dir="/tmp")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the checkpoint folder, for jobs that write intermediate tables."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint, but computes ``df`` a single time (an RDD
    checkpoint recomputes its input in a second job) and keeps it columnar, so later
    stages read only the columns they use.
    """
    folder = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
