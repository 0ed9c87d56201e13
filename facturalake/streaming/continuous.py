"""Ingest arriving invoice files batch by batch, with the ledger store as the only state.

Each trigger of the file stream is loaded as one batch of the ledger store (see
``plans.ledger_load``). Payloads count one by one, by modification time and then name: a copy
of a document that this stream has loaded is a duplicate, however late it arrives; one sharing a
CUFE, CUDE or (sender, type, number) with a document then in the ledger is already loaded; the
rest are appended to the ledger tables, and the batch commits as one unit.

Spark's stream checkpoint fixes which files each batch number takes, and the store
records which batches committed.  A restarted stream replays the last uncommitted batch
with the same files; a committed batch is skipped, so the final rows do not depend on
where the stream stopped.  Issue dates play no part in the stream: there is no
watermark, and a document issued long ago still loads and updates its own period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from facturalake.plans import ledger_load
from facturalake.sources.ledger_store import LedgerStore

FILE_SCHEMA = ("file_id bigint, tenant_id string, path string, modification_time timestamp_ntz, length bigint, "
               "content binary")


def load_trigger(files: DataFrame, batch: int, store: LedgerStore, type_map: DataFrame,
                 base_documents: DataFrame | None) -> None:
    """Load one trigger's files as batch ``batch`` of ``store`` (skipped when already committed)."""
    ledger_load.load_batch(files, type_map, store, batch, base_documents, arrival_order=True)


def start_ingestion(files: DataFrame, store: LedgerStore, checkpoint: str, type_map: DataFrame,
                    base_documents: DataFrame | None = None, available_now: bool = False,
                    interval: str = "1 minute") -> StreamingQuery:
    """Start loading the streaming DataFrame ``files`` (rows shaped like ``invoice_files``) into ``store``.

    ``checkpoint`` is the stream's own checkpoint folder (shared storage on a cluster).
    With ``available_now`` the stream takes what has arrived, in batches, and stops.
    """
    writer = (files.writeStream.queryName("invoice_ingestion").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch: load_trigger(df, batch, store, type_map, base_documents)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def parquet_file_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Invoice-file rows arriving as Parquet files in ``landing``, oldest file first."""
    return (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def final_outcomes(store: LedgerStore) -> DataFrame:
    """One row per payload over every committed batch: tenant, source name and outcome."""
    out = store.read("payload_outcomes")
    if out is None:
        return store.spark.createDataFrame([], "tenant_id string, source_name string, outcome string")
    return out.select("tenant_id", "source_name", "outcome")


def current_declaration(store: LedgerStore) -> DataFrame:
    """The four-month declaration of every document loaded so far, from the per-batch sums."""
    out = ledger_load.committed_declaration(store)
    if out is None:
        return store.spark.createDataFrame(
            [], "tenant_id string, concept string, period string, amount decimal(24,2)")
    return out
