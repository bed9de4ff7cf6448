"""Crash-dictionary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import dictionary as ops
from pulsegrid.session import scratch_path
from pulsegrid.sources.lines import ACCEPTED, write_outcomes
from pulsegrid.sources.tables import read_table


def parse_dict_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted dictionary entries; lines without a value are quarantined."""
    stored = write_outcomes(ops.bind_dict_lines(read_table(spark, tables, "dict_lines")),
                            scratch_path(spark, "dict_lines"))
    return stored.where(F.col("outcome") == ACCEPTED).select("line_id", "key", "value")


def dictionary_first_half_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes from 100 for the first half of each key's entries."""
    return ops.first_half_codes(ops.parse_dict(read_table(spark, tables, "dict_lines")))


# Jobs of this module, by name.
JOBS = (
    "parse_dict_lines",
    "dictionary_first_half_codes",
)
