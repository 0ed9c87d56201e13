"""DataFrame operators: parsing, extraction, deduplication, ledger, reports and queries."""
