"""Readers and writers: dataset bundles, CSV and zip ingest, layouts and file metadata."""
