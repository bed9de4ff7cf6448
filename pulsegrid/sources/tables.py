"""Access to the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as `<tables_dir>/<name>.parquet`.

    Column pruning and filters reach the Parquet scan, so callers select
    only the columns they use.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Where a file stream finds a table, be it one file or a folder of files.

    A stream takes no single file, but it does take a pattern; this one
    matches the table's own name only.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
