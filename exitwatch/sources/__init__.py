"""Readers and writers: declared-schema Parquet tables, drifting CSV files, job tables."""
