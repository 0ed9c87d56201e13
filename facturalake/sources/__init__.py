"""Sources and sinks: folder scans, ZIP expansion, payload repair, and the batch-committed ledger store."""
