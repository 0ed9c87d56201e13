"""Continuous ingestion: arriving invoice files in micro-batches, with the ledger as the only state."""
