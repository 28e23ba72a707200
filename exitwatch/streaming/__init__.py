"""Structured Streaming jobs: panel ingest and incremental feature refresh."""
