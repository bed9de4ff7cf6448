"""Crash issues across releases: rollup, range filter, ordinals, chart.

Release labels are compared as text, in code-point order, so '312'
sorts between '311988' and '312010'.  An issue is `summary|ctype`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.operators.ordinals import ordinals_within

ROLLUP_KEYS = ("bizid", "osid", "issue", "version")


def with_issue(crashes: DataFrame) -> DataFrame:
    """Keep rows whose summary, ctype, pv and uv are set; add `issue`."""
    complete = (F.col("summary").isNotNull() & F.col("ctype").isNotNull()
                & F.col("pv").isNotNull() & F.col("uv").isNotNull())
    return (crashes.where(complete)
            .withColumn("issue", F.concat(F.col("summary"), F.lit("|"), F.col("ctype"))))


def issue_rollup(crashes: DataFrame) -> DataFrame:
    """pv and uv summed per product, OS, issue and release over all days.

    uv is a sum of daily counts, not a distinct count.  `tip` is 'pv|uv'.
    A null OS forms its own group.
    """
    rolled = (with_issue(crashes).groupBy(*ROLLUP_KEYS)
              .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")))
    return rolled.withColumn(
        "tip", F.concat(F.col("pv").cast("string"), F.lit("|"), F.col("uv").cast("string")))


def filter_issues(rollup: DataFrame, bizid: str, prefix: str,
                  min_version: str, max_version: str) -> DataFrame:
    """One product, issues starting with `prefix`, versions in [min, max)."""
    return rollup.where((F.col("bizid") == bizid)
                        & F.col("issue").startswith(prefix)
                        & (F.col("version") >= min_version)
                        & (F.col("version") < max_version))


def issue_first_version(terms: DataFrame) -> DataFrame:
    """Lowest version per issue among the given rows."""
    return terms.groupBy("issue").agg(F.min("version").alias("first_version"))


def version_ordinals(terms: DataFrame) -> DataFrame:
    """Distinct versions numbered from 0 in ascending text order.

    The numbering window sees one row per distinct release label, never
    the fact rows, so its single sort stays small.
    """
    versions = terms.select("version").distinct()
    return versions.withColumn(
        "ordinal", (F.row_number().over(Window.orderBy("version")) - 1).cast("int"))


def issue_ordinals(first_versions: DataFrame) -> DataFrame:
    """Issues numbered from 0: newest first version first, ties by issue.

    Issues are numbered within their first version, and each first
    version is offset by the number of issues in newer ones, taken from a
    table with one row per version.  No task sorts all issues.
    """
    local = first_versions.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy("first_version").orderBy("issue")) - 1)
    sizes = first_versions.groupBy("first_version").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.orderBy(F.col("first_version").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("first_version",
                           F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset"))
    return (local.join(offsets, "first_version")
            .select("issue", "first_version",
                    (F.col("_offset") + F.col("_local")).cast("int").alias("ordinal")))


def issue_version_cells(terms: DataFrame, issue_ords: DataFrame,
                        version_ords: DataFrame) -> DataFrame:
    """Chart cells: x = issue ordinal, low = version ordinal, high = low + 1.

    One cell per input row; an issue seen on two systems in one release
    gives two equal cells, told apart by `osid`.
    """
    x = issue_ords.select("issue", F.col("ordinal").alias("x"))
    low = version_ords.select("version", F.col("ordinal").alias("low"))
    return (terms.select("issue", "version", "osid")
            .join(x, "issue").join(low, "version")
            .select("issue", "version", "osid", "x", "low",
                    (F.col("low") + 1).cast("int").alias("high")))


def version_series(cells: DataFrame, stack: str = "Tasks") -> DataFrame:
    """One chart series per version with its cells sorted by x, low, high."""
    return (cells.groupBy("version")
            .agg(F.sort_array(F.collect_list(F.struct("x", "low", "high"))).alias("data"))
            .select(F.col("version").alias("name"), F.lit(stack).alias("stack"), "data"))


def series_json(series: DataFrame) -> DataFrame:
    """Each series rendered as one chart JSON object."""
    return series.select("name", F.to_json(F.struct("name", "stack", "data")).alias("json"))


def issue_release_spans(crashes: DataFrame) -> DataFrame:
    """Unbroken runs of a product's releases in which an issue occurs.

    x is the issue's place among the product's issues by name; low and high
    (exclusive) are places among its releases, in text order.  An issue with
    a second span was gone for at least one release and came back.
    """
    seen = with_issue(crashes).groupBy("bizid", "issue", "version").agg(F.sum("pv").alias("pv")).checkpoint()
    placed = (seen.join(ordinals_within(seen, "bizid", "version", "_v"), ["bizid", "version"])
              .join(ordinals_within(seen, "bizid", "issue", "x"), ["bizid", "issue"]))
    # Within a run, places grow as fast as row numbers do.
    run = F.col("_v") - F.row_number().over(Window.partitionBy("bizid", "issue").orderBy("_v"))
    return (placed.withColumn("_run", run).groupBy("bizid", "issue", "x", "_run")
            .agg(F.min("_v").alias("low"), (F.max("_v") + 1).alias("high"),
                 F.min("version").alias("first_version"), F.max("version").alias("last_version"),
                 F.sum("pv").alias("pv"))
            .drop("_run"))


def issue_daily_trend(crashes: DataFrame) -> DataFrame:
    """pv, uv and contributing release count per date, product and issue."""
    return (with_issue(crashes).groupBy("stat_date", "bizid", "issue")
            .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"),
                 F.count_distinct("version").alias("releases")))


def top_issues_per_version(crashes: DataFrame, k: int = 5) -> DataFrame:
    """The k issues with most crashes per product release.

    The rank filter lets Spark keep only the top rows of each group
    before the window's shuffle.
    """
    per_issue = (with_issue(crashes).groupBy("bizid", "version", "issue")
                 .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")))
    place = F.row_number().over(Window.partitionBy("bizid", "version")
                                .orderBy(F.col("pv").desc(), F.col("issue")))
    return (per_issue.withColumn("place", place.cast("int"))
            .where(F.col("place") <= k)
            .select("bizid", "version", "place", "issue", "pv", "uv"))


def crash_row_problems(crashes: DataFrame) -> DataFrame:
    """Each row with `reason`: null when valid, else the first rule broken."""
    missing = (F.col("summary").isNull() | F.col("ctype").isNull()
               | F.col("pv").isNull() | F.col("uv").isNull())
    reason = (F.when(missing, F.lit("null_field"))
              .when(F.col("uv") > F.col("pv"), F.lit("uv_above_pv")))
    return crashes.withColumn("reason", reason)


def release_regressions(crashes: DataFrame) -> DataFrame:
    """How each issue's share of a release's crashes changed since the product's release before.

    One row per (bizid, version, issue) that occurs in either of the two; the
    first release of a product has none before it.  Every share is given to
    its own release and to the next one, so the two meet in one aggregate.
    """
    own = with_issue(crashes).groupBy("bizid", "version", "issue").agg(F.sum("pv").alias("_pv"))
    releases = Window.partitionBy("bizid").orderBy("version")
    totals = (own.groupBy("bizid", "version").agg(F.sum("_pv").alias("_all"))
              .withColumn("_before", F.lag("version").over(releases)).withColumn("_after", F.lead("version").over(releases)))
    share = F.when(F.col("_all") == 0, 0.0).otherwise(F.col("_pv") / F.col("_all"))
    side = lambda version, before, now, then: F.struct(
        version.alias("version"), before.alias("previous_version"), now.alias("_now"), then.alias("_then"))
    zero = F.lit(0.0)
    both = F.array(side(F.col("version"), F.col("_before"), share, zero),
                   side(F.col("_after"), F.col("version"), zero, share))
    return (own.join(totals, ["bizid", "version"]).select("bizid", "issue", F.inline(both))
            .where(F.col("version").isNotNull() & F.col("previous_version").isNotNull())
            .groupBy("bizid", "version", "issue", "previous_version")
            .agg(F.sum("_now").alias("share"), F.sum("_then").alias("previous_share"))
            .withColumn("change", F.col("share") - F.col("previous_share")))
