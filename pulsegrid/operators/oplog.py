"""Operation log: tab-separated `bizid osid version business uid` lines.

The log is laid out as Parquet partitioned by product, OS, version and
business, then queried with SQL whose parameters are bound, not spliced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.lines import accepted, bind_fields
from pulsegrid.sources.partitioned import read_partitioned, string_schema

OPCODE_FIELDS = ("bizid", "osid", "version", "business", "uid")
PARTITION_COLUMNS = ("bizid", "osid", "version", "business")
OPCODE_SCHEMA = string_schema(("uid",) + PARTITION_COLUMNS)


def bind_opcode_lines(lines: DataFrame) -> DataFrame:
    """Bind raw lines; trailing empty fields are dropped before counting."""
    return bind_fields(lines, "\t", OPCODE_FIELDS, keep_trailing_empty=False)


def parse_opcodes(lines: DataFrame) -> DataFrame:
    """Accepted operation records with their line id."""
    return accepted(bind_opcode_lines(lines), OPCODE_FIELDS)


def partition_manifest(ops: DataFrame, by: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Distinct partition tuples with their row counts.

    Empty values are reported as null, as the partitioned layout stores
    them.
    """
    return (ops.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in by])
            .groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows")))


def read_oplog(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned log with every column as text."""
    return read_partitioned(spark, path, OPCODE_SCHEMA).select(*OPCODE_FIELDS)


PRODUCT_VERSIONS_SQL = (
    "SELECT bizid, osid, version, business, uid FROM {oplog} "
    "WHERE bizid = :biz AND version IN (:v1, :v2)")


def query_product_versions(spark: SparkSession, oplog: DataFrame, biz: str,
                           versions: tuple[str, str]) -> DataFrame:
    """Rows of one product and two versions, via SQL with bound text.

    Parameters are bound as string literals, so '01' never matches '1'
    and the predicates prune partition directories.
    """
    return spark.sql(PRODUCT_VERSIONS_SQL,
                     args={"biz": biz, "v1": versions[0], "v2": versions[1]},
                     oplog=oplog)


def partition_paths(manifest: DataFrame, by: Sequence[str] = PARTITION_COLUMNS,
                    default: str = "__HIVE_DEFAULT_PARTITION__") -> DataFrame:
    """Add `path`, the directory (relative to the folder root) of each
    partition tuple; a null value maps to the default partition name."""
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(default))) for c in by]
    return manifest.withColumn("path", F.concat_ws("/", *parts))
