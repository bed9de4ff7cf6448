"""SQL over registered DataFrames with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Run `sql` with each DataFrame in `tables` available by name.

    Named parameters (`:name`) are bound from `args` as typed literals,
    never spliced into the text, so a string '01' stays a string and the
    optimizer still sees constants it can push into scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
