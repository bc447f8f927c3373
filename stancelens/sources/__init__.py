"""Readers and writers: Parquet tables, ZIP archives, CSV, JSON Lines and text sinks."""
