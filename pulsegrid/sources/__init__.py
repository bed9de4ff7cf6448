"""Readers and writers: Parquet tables, raw text logs, reports, topics."""
