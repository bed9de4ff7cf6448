"""The history of a table over repeated full loads, kept as versions of its rows.

A version is a row's values over a run of loads.  Each load writes one folder
with the versions it closed and those that are open after it, so closed ones
are never written again and a load that is repeated replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(folder: str, load: int) -> str:
    return f"{folder}/load={load}"


def record_load(rows: DataFrame, folder: str, load: int, key: str) -> None:
    """Compare a full load with the one before it and store what changed.

    Loads are numbered from 1 and recorded in order.  `rows` holds each key
    once; all other columns are compared, null equal to null.
    """
    columns = [c for c in rows.columns if c != key]
    values = F.struct(*columns)
    new = rows.select(key, values.alias("_new"))
    if load == 1:
        both = new.withColumn("_old", F.lit(None).cast(new.schema["_new"].dataType)).withColumn("_from", F.lit(None).cast("int"))
        both = both.withColumn("_began", F.lit(None).cast("string"))
    else:
        open_before = rows.sparkSession.read.parquet(_folder(folder, load - 1)).where("is_open")
        old = open_before.select(key, values.alias("_old"), F.col("valid_from").alias("_from"), F.col("began").alias("_began"))
        both = old.join(new, key, "full")
    same, gone, added = F.col("_old").eqNullSafe(F.col("_new")), F.col("_new").isNull(), F.col("_old").isNull()
    version = lambda value, start, end, began, ended, is_open: F.struct(
        value.alias("_value"), start.cast("int").alias("valid_from"), end.cast("int").alias("valid_to"),
        began.alias("began"), ended.cast("string").alias("ended"), F.lit(is_open).alias("is_open"))
    null, now = F.lit(None), F.lit(load)
    closed = version(F.col("_old"), F.col("_from"), now, F.col("_began"),
                     F.when(gone, "removed").otherwise("changed"), False)
    opened = version(F.col("_new"), F.when(same, F.col("_from")).otherwise(now), null,
                     F.when(same, F.col("_began")).when(added, "added").otherwise("changed"), null, True)
    versions = F.array_compact(F.array(F.when(~added & ~same, closed), F.when(~gone, opened)))
    (both.select(key, F.inline(versions)).select(key, "valid_from", "valid_to", "_value.*", "began", "ended", "is_open")
     .write.mode("overwrite").parquet(_folder(folder, load)))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions: valid from one load until just before another, which is null for those still open.

    `began` says whether a version was added or changed, `ended` whether it
    was changed or removed.
    """
    stored = spark.read.parquet(folder)
    last = stored.select(F.max("load")).scalar()
    return stored.where(~F.col("is_open") | (F.col("load") == last)).drop("is_open", "load")


def rows_at(history: DataFrame, load: int, columns: Sequence[str]) -> DataFrame:
    """The table as it was in one load."""
    held = (F.col("valid_from") <= load) & (F.col("valid_to").isNull() | (F.col("valid_to") > load))
    return history.where(held).select(*columns)
