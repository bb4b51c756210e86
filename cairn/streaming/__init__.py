"""Incremental ingest of the ledger file stream into merge-on-read tables."""
