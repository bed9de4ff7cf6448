"""Joins and counts along an ordered axis, such as time or price.

All build on one running aggregate.  Rows of a key are cut into buckets of
the axis and each bucket starts from what the earlier ones add up to, so a
key with a third of all rows is worked on by as many tasks as it has
buckets, and no pairs of rows are ever formed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def time_bucket(at: Column, seconds: int = HOUR) -> Column:
    """The number of the time bucket that an instant lies in."""
    return F.floor(F.unix_seconds(at) / seconds)


def running(rows: DataFrame, keys: Sequence[str], bucket: str, order_by: Sequence[str], value: str,
            combine: Callable[[str], Column], nothing: int | None = None) -> DataFrame:
    """Replace `value` by its aggregate over all rows of the keys up to the row itself.

    `combine` is F.sum, F.max or another aggregate that can combine its own
    results.  `bucket` rises with `order_by`; no value so far gives null.
    What comes from earlier buckets is left out where it equals `nothing`, a
    value that changes no other, such as 0 for sums; it may then give null.
    """
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*keys, bucket).agg(combine(value).alias(value))
               .withColumn(value, combine(value).over(before)).where(F.col(value).isNotNull()))
    if nothing is not None:
        carried = carried.where(F.col(value) != nothing)
    both = rows.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    so_far = (Window.partitionBy(*keys, bucket).orderBy("_own", *order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn(value, combine(value).over(so_far)).where("_own").drop("_own")


def as_of_join(points: DataFrame, events: DataFrame, keys: Sequence[str], point_time: str, event_time: str,
               columns: dict[str, str], bucket_seconds: int = HOUR) -> DataFrame:
    """Every point with the latest event of the same keys that is not after it.

    `columns` maps the event columns to take to their names in the result;
    they are null where no event came before.  Of events at one time the one
    with the greatest values in these columns counts, in their order.  Rows
    with a null key or time find nothing.
    """
    known = F.lit(True)
    for c in (*keys, event_time):
        known = known & F.col(c).isNotNull()
    # The greatest struct is that of the latest event.
    latest = F.struct(F.col(event_time).alias("_at"), *(F.col(c).alias(f"_{k}") for k, c in enumerate(columns)))
    asked = points.select(*keys, F.col(point_time).alias("_at"), F.lit(1).alias("_turn"), F.struct("*").alias("_point"))
    given = events.where(known).select(*keys, F.col(event_time).alias("_at"), F.lit(0).alias("_turn"), latest.alias("_event"))
    rows = (given.unionByName(asked, allowMissingColumns=True)
            .withColumn("_bucket", time_bucket(F.col("_at"), bucket_seconds)))
    found = running(rows, keys, "_bucket", ["_at", "_turn"], "_event", F.max).where(F.col("_turn") == 1)
    return found.select("_point.*", *(F.col(f"_event._{k}").alias(name) for k, name in enumerate(columns.values())))


def covering_counts(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point_time: str, start: str, end: str,
                    out_col: str, bucket_seconds: int = HOUR) -> DataFrame:
    """Add how many intervals of the same keys hold each point, both ends included.

    Starts that have come less ends that have passed give the count.
    Intervals with a null key or end are left out, and ends do not come
    before starts.  A bucket learns of earlier ones only how many intervals
    are still open, and nothing if none is.
    """
    known = F.lit(True)
    for c in (*keys, start, end):
        known = known & F.col(c).isNotNull()
    edge = lambda at, turn, change: F.struct(F.col(at).alias("_at"), F.lit(turn).alias("_turn"),
                                             F.lit(change).cast("bigint").alias("_open"))
    edges = intervals.where(known).select(*keys, F.inline(F.array(edge(start, 0, 1), edge(end, 2, -1))))
    # Keys and time have columns of their own already.
    own = {point_time: "_at"} | {k: k for k in keys}
    rest = F.struct(*(c for c in points.columns if c not in own))
    asked = points.select(*keys, F.col(point_time).alias("_at"), F.lit(1).alias("_turn"), rest.alias("_point"))
    rows = (edges.unionByName(asked, allowMissingColumns=True)
            .withColumn("_bucket", time_bucket(F.col("_at"), bucket_seconds)))
    found = running(rows, keys, "_bucket", ["_at", "_turn"], "_open", F.sum, nothing=0).where(F.col("_turn") == 1)
    return found.select(*(F.col(own.get(c, f"_point.{c}")).alias(c) for c in points.columns),
                        F.coalesce("_open", F.lit(0)).alias(out_col))


def not_beaten(items: DataFrame, group: str, low: str, high: str, bucket_width: int = 10) -> DataFrame:
    """Items that no other of their group beats on both columns: one lower, the other higher.

    Going up in `low`, an item is beaten when a smaller one had more in
    `high`.  Items equal in both stay or go together; rows with a null in
    any of the three columns are left out.
    """
    known = items.where(F.col(group).isNotNull() & F.col(low).isNotNull() & F.col(high).isNotNull())
    best = (known.groupBy(group, F.col(low).alias("_at")).agg(F.max(high).alias("_best")).withColumn("_turn", F.lit(1)))
    # Items come before the best of their own place, so only smaller ones count.
    asked = known.select(group, F.col(low).alias("_at"), F.lit(0).alias("_turn"), F.col(high).alias("_high"),
                         F.struct("*").alias("_item"))
    rows = best.unionByName(asked, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("_at") / bucket_width))
    found = running(rows, [group], "_bucket", ["_at", "_turn"], "_best", F.max).where(F.col("_turn") == 0)
    return found.where(F.col("_best").isNull() | (F.col("_best") <= F.col("_high"))).select("_item.*")
