"""Composed plans: a folder run from files to outcomes, and the resumable load of a batch into the ledger."""
