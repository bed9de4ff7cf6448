"""Positions of rows within a group, without one task per group.

A plain `row_number()` over `Window.partitionBy(key)` sorts a whole group
in one task, so one hot key holding a third of all rows stalls the job.
Here each group is first cut into buckets of a numeric ordering column;
rows are numbered within their (key, bucket), and every bucket learns how
many rows of its key come before it from a small table of bucket sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, keys: Sequence[str], order_col: str,
                     bucket_width: int = 1 << 16, pos_col: str = "pos",
                     size_col: str = "group_size") -> DataFrame:
    """Add the 0-based position of each row in its group and the group size.

    `order_col` must be integral and unique within a group (a line id, an
    offset); rows are numbered in its ascending order.  Work is spread
    over (key, order_col div bucket_width) partitions.
    """
    keys = list(keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(
            Window.partitionBy(*keys, "_bucket").orderBy(order_col)) - 1)
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias(size_col))
    return (local.join(offsets, on=[*keys, "_bucket"], how="inner")
            .withColumn(pos_col, F.col("_offset") + F.col("_local"))
            .drop("_bucket", "_local", "_offset"))


def positions_in_order(df: DataFrame, order_by: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """Number all rows from 0 in ascending order of any columns, nulls first.

    Rows are dealt out by ranges of their values and numbered within a range;
    a table with one row per range holds how many rows lie before it.  The
    ranges are checkpointed, since drawing them anew could move their borders.
    """
    order = [F.asc_nulls_first(c) for c in order_by]
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranged.withColumn("_local", local).join(offsets, "_range")
            .withColumn(pos_col, F.col("_offset") + F.col("_local")).drop("_range", "_offset", "_local"))


def ordinals_within(df: DataFrame, group: str, col: str, out_col: str) -> DataFrame:
    """(group, col, out_col): each group's distinct values numbered from 0 in ascending order."""
    placed = positions_in_order(df.select(group, col).distinct(), [group, col], "_pos")
    first = placed.groupBy(group).agg(F.min("_pos").alias("_first"))
    return placed.join(first, group).select(group, col, (F.col("_pos") - F.col("_first")).cast("int").alias(out_col))
