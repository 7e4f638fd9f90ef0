"""Readers and writers: Parquet tables, landed JSON files and bronze loads."""
