"""Operation-log jobs: partitioned layout, manifest, SQL query, slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import oplog as ops
from pulsegrid.session import scratch_path
from pulsegrid.sources.lines import ACCEPTED, write_outcomes
from pulsegrid.sources.partitioned import (append_partition, partition_slice,
                                           spec_violations, write_partitioned)
from pulsegrid.sources.tables import read_table

SLICE_SPEC = {"bizid": "16", "osid": "02", "version": "620104", "business": "31"}
QUERY_BIZ = "01"
QUERY_VERSIONS = ("421000", "620104")
FIXED_SPEC = {"bizid": "07", "osid": "01"}


def _opcodes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.parse_opcodes(read_table(spark, tables, "opcode_lines"))


def parse_opcode_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted operation records; short lines go to a quarantine table."""
    stored = write_outcomes(ops.bind_opcode_lines(read_table(spark, tables, "opcode_lines")),
                            scratch_path(spark, "opcode_lines"))
    return stored.where(F.col("outcome") == ACCEPTED).select("line_id", *ops.OPCODE_FIELDS)


def load_partitioned(spark: SparkSession, tables: str, name: str) -> tuple[str, str]:
    """Bind the log (records and rejects in one pass), then lay the
    records out by partition values.  Returns (records folder, bound
    folder)."""
    bound = scratch_path(spark, f"{name}-bound")
    stored = write_outcomes(ops.bind_opcode_lines(read_table(spark, tables, "opcode_lines")), bound)
    records = stored.where(F.col("outcome") == ACCEPTED).select(*ops.OPCODE_FIELDS)
    out = scratch_path(spark, name)
    write_partitioned(records, out, ops.PARTITION_COLUMNS, mode="append")
    return out, bound


def opcode_partition_load(spark: SparkSession, tables: str) -> DataFrame:
    """The partitioned folder read back with an all-string schema."""
    out, _ = load_partitioned(spark, tables, "opcode_partitions")
    manifest = ops.partition_paths(ops.partition_manifest(ops.read_oplog(spark, out)))
    manifest.write.parquet(out + "-manifest")
    return ops.read_oplog(spark, out)


def opcode_partition_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct partitions with row counts (empty values as null)."""
    return ops.partition_manifest(_opcodes(spark, tables))


def opcode_partition_query(spark: SparkSession, tables: str) -> DataFrame:
    """SQL over the partitioned folder with bound text parameters."""
    out, _ = load_partitioned(spark, tables, "opcode_query")
    return ops.query_product_versions(spark, ops.read_oplog(spark, out), QUERY_BIZ, QUERY_VERSIONS)


def opcode_partition_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of one full partition."""
    return partition_slice(_opcodes(spark, tables), SLICE_SPEC).select(*ops.OPCODE_FIELDS)


def opcode_fixed_partition_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append product 07 rows into the fixed partition bizid=07/osid=01,
    rejecting rows whose values contradict it; read the partition back."""
    rows = _opcodes(spark, tables).where(F.col("bizid") == FIXED_SPEC["bizid"])
    out = scratch_path(spark, "opcode_fixed")
    spec_violations(rows, FIXED_SPEC).write.parquet(out + "-rejected")
    good = partition_slice(rows, FIXED_SPEC).select(*ops.OPCODE_FIELDS)
    append_partition(good, out, FIXED_SPEC)
    return ops.read_oplog(spark, out)


# Jobs of this module, by name.
JOBS = (
    "parse_opcode_lines",
    "opcode_partition_load",
    "opcode_partition_manifest",
    "opcode_partition_query",
    "opcode_partition_slice",
    "opcode_fixed_partition_append",
)
