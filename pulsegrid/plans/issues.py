"""Crash-issue jobs: rollup, range filter, ordinals and release chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import issues as ops
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import read_table

# The chart's product, package prefix and half-open release range.
CHART_BIZID = "voice"
CHART_PREFIX = "com.example.voice"
CHART_MIN_VERSION = "311988"
CHART_MAX_VERSION = "312085"

ROLLUP_COLUMNS = ["bizid", "osid", "issue", "version", "pv", "uv", "tip"]


def _crashes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "crash_stats")


def _filtered(spark: SparkSession, tables: str) -> DataFrame:
    return ops.filter_issues(ops.issue_rollup(_crashes(spark, tables)), CHART_BIZID,
                             CHART_PREFIX, CHART_MIN_VERSION, CHART_MAX_VERSION)


def issue_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """pv/uv per product, OS, issue and release over all days."""
    return ops.issue_rollup(_crashes(spark, tables)).select(*ROLLUP_COLUMNS)


def issue_filter(spark: SparkSession, tables: str) -> DataFrame:
    """The rollup of the chart's product, prefix and release range."""
    return _filtered(spark, tables).select(*ROLLUP_COLUMNS)


def issue_first_version(spark: SparkSession, tables: str) -> DataFrame:
    """First release of each filtered issue within the range."""
    return ops.issue_first_version(_filtered(spark, tables))


def version_ordinals(spark: SparkSession, tables: str) -> DataFrame:
    """Filtered releases numbered from 0 in text order."""
    return ops.version_ordinals(_filtered(spark, tables))


def issue_ordinals(spark: SparkSession, tables: str) -> DataFrame:
    """Filtered issues numbered from 0, newest first release first."""
    return ops.issue_ordinals(ops.issue_first_version(_filtered(spark, tables)))


def _cells(spark: SparkSession, tables: str) -> DataFrame:
    terms = _filtered(spark, tables)
    return ops.issue_version_cells(terms, ops.issue_ordinals(ops.issue_first_version(terms)),
                                   ops.version_ordinals(terms))


def issue_version_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Chart cells of every filtered issue-release-OS row."""
    return _cells(spark, tables)


def issue_timeline_chart(spark: SparkSession, tables: str) -> DataFrame:
    """One series per release; also writes the label list and chart JSON."""
    terms = _filtered(spark, tables)
    labels = ops.issue_ordinals(ops.issue_first_version(terms))
    cells = ops.issue_version_cells(terms, labels, ops.version_ordinals(terms))
    series = ops.version_series(cells)
    out = scratch_path(spark, "issue_timeline")
    labels.orderBy("ordinal").select("ordinal", "issue").write.json(out + "/labels")
    ops.series_json(series).orderBy("name").select("json").write.text(out + "/series")
    return series


def issue_release_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of releases in which each issue of a product occurs."""
    return ops.issue_release_spans(_crashes(spark, tables))


def issue_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Daily pv/uv per product and issue over all releases and systems."""
    return ops.issue_daily_trend(_crashes(spark, tables))


def top_issues_per_version(spark: SparkSession, tables: str) -> DataFrame:
    """Five issues with most crashes in each product release."""
    return ops.top_issues_per_version(_crashes(spark, tables))


def release_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Which issues got worse or better from each release of a product to the next."""
    return ops.release_regressions(_crashes(spark, tables))


def validate_crash_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine rows that break the record rules; keep the rest.

    One pass writes both sides, partitioned by outcome; the returned
    rows are the quarantined report ids with their reason.
    """
    checked = ops.crash_row_problems(_crashes(spark, tables)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")))
    out = scratch_path(spark, "crash_stats_checked")
    checked.write.partitionBy("outcome").parquet(out)
    back = spark.read.schema(checked.schema).parquet(out)
    return back.where(F.col("outcome") == "quarantined").select("report_id", "reason")


# Jobs of this module, by name.
JOBS = (
    "release_regressions",
    "issue_rollup",
    "issue_filter",
    "issue_first_version",
    "version_ordinals",
    "issue_ordinals",
    "issue_version_cells",
    "issue_timeline_chart",
    "issue_release_spans",
    "issue_daily_trend",
    "top_issues_per_version",
    "validate_crash_stats",
)
