"""Structured Streaming jobs: continuous validation, ingest, upsert and counts."""
