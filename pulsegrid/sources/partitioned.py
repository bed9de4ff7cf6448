"""Parquet folders laid out as `column=value` directories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def string_schema(names: Sequence[str]) -> StructType:
    """An all-string schema; reading with it keeps '01' as text."""
    return StructType([StructField(n, StringType(), True) for n in names])


def write_partitioned(df: DataFrame, path: str, by: Sequence[str],
                      mode: str = "append") -> None:
    """Append each row under the directory named by its partition values.

    One scan of the input writes every partition.  Rows are first
    clustered by the partition values (`rebalance`, which adaptive
    execution splits when one partition is large), so each task writes
    few files.  Partition values live only in directory names; an empty
    value is written as the default partition and reads back as null.
    Rerunning an append writes the rows again.
    """
    (df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a partitioned folder from its root with an explicit schema.

    Filters on partition columns prune directories before any file is
    opened.
    """
    return spark.read.schema(schema).parquet(path)


def partition_slice(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Rows whose partition values equal `spec` exactly (text compare)."""
    cond = F.lit(True)
    for column, value in spec.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def spec_violations(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Rows that carry a value contradicting `spec` (null included)."""
    bad = F.lit(False)
    for column, value in spec.items():
        bad = bad | ~F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    return df.where(bad)


def append_partition(df: DataFrame, path: str, spec: Mapping[str, str]) -> None:
    """Append a table into one fixed partition, e.g. `bizid=07/osid=01`.

    Rows must agree with `spec`; pass them through `spec_violations`
    first.  The spec columns are dropped from the files, since the
    directory names hold them.
    """
    target = path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in spec.items())
    df.drop(*spec.keys()).write.mode("append").parquet(target)
