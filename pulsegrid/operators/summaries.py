"""Small daily summaries that answer questions about longer periods.

Sketches of single days are stored once and merged when asked, so the
request log is never read again.  Theta sketches estimate how many visitors
groups have in common, and KLL sketches estimate percentiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import utc_date
from pulsegrid.operators.requests import distinct_requests

#: A theta sketch keeps up to 2**14 visitors: a standard error of 0.8 %.
AUDIENCE_LOG_SIZE = 14
#: Ranks of a KLL sketch of this size are off by less than 0.1 %.
DELAY_SIZE = 4096


def monday(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.next_day(F.date_sub(day, 7), "Mon")


def daily_audiences(views: DataFrame) -> DataFrame:
    """(day, category, audience): a sketch of the cookie visitors of each UTC day and category.

    `views` has ts, uid and category; rows where uid or category is null do
    not count, and repeated rows change nothing.
    """
    return (views.where(F.col("uid").isNotNull() & F.col("category").isNotNull())
            .groupBy(utc_date(F.col("ts")).alias("day"), "category")
            .agg(F.theta_sketch_agg("uid", F.lit(AUDIENCE_LOG_SIZE)).alias("audience")))


def weekly_overlap(audiences: DataFrame) -> DataFrame:
    """(week_start, category_a, category_b, shared, either) of all pairs of categories.

    Works on stored `daily_audiences` only.  `shared` and `either` estimate
    the visitors of both and of at least one of the two in a week.
    """
    weekly = (audiences.groupBy(monday(F.col("day")).alias("week_start"), "category")
              .agg(F.theta_union_agg("audience", F.lit(AUDIENCE_LOG_SIZE)).alias("audience")))
    side = lambda name: weekly.select("week_start", F.col("category").alias(f"category_{name}"), F.col("audience").alias(name))
    estimate = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("double").alias(name)
    return (side("a").join(side("b"), "week_start").where(F.col("category_a") < F.col("category_b"))
            .select("week_start", "category_a", "category_b", estimate(F.theta_intersection("a", "b"), "shared"),
                    estimate(F.theta_union("a", "b", F.lit(AUDIENCE_LOG_SIZE)), "either")))


def daily_delays(requests: DataFrame) -> DataFrame:
    """(day, requests, delays): distinct requests of each UTC day and a sketch of how late
    they were logged, in whole milliseconds."""
    delay = F.floor((F.unix_micros("logged_at") - F.unix_micros("ts")) / 1000).cast("bigint")
    return (distinct_requests(requests, "ts", "logged_at").groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_bigint(delay, F.lit(DELAY_SIZE)).alias("delays")))


def delays_of_ranges(delays: DataFrame) -> DataFrame:
    """(from_date, to_date, requests, p50_ms, p99_ms) of all ranges between two stored days.

    Works on stored `daily_delays` only.  Each range adds one day to the
    range before it, so every day is merged once a range.
    """
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One small row a day: the dates before it are the starts of its ranges.
    starts = (delays.select("day", F.collect_list("day").over(so_far).alias("_days"))
              .select("day", F.explode("_days").alias("from_date")))
    within = Window.partitionBy("from_date").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.join(delays, "day").select(
        "from_date", F.col("day").alias("to_date"), F.sum("requests").over(within).alias("requests"),
        F.kll_merge_agg_bigint("delays", F.lit(DELAY_SIZE)).over(within).alias("_all"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("_all", F.lit(q))
    return merged.select("from_date", "to_date", "requests", quantile(0.5).alias("p50_ms"), quantile(0.99).alias("p99_ms"))
