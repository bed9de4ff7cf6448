"""Crash dictionary: comma-separated `key,value` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.ordinals import positions_within
from pulsegrid.sources.lines import accepted, bind_fields

DICT_FIELDS = ("key", "value")


def bind_dict_lines(lines: DataFrame) -> DataFrame:
    """Bind raw lines; trailing empty fields are dropped before counting."""
    return bind_fields(lines, ",", DICT_FIELDS, keep_trailing_empty=False)


def parse_dict(lines: DataFrame) -> DataFrame:
    """Accepted dictionary entries with their line id."""
    return accepted(bind_dict_lines(lines), DICT_FIELDS)


def first_half_codes(entries: DataFrame, key: str = "key", order_col: str = "line_id",
                     base: int = 100) -> DataFrame:
    """Keep the first floor(n/2) entries of each key, coded base, base+1, ...

    Entries are ordered by `order_col`; a key with one entry gives no
    rows.  Positions come from `positions_within`, so a key holding a
    large share of all lines is numbered by many tasks.
    """
    pos = positions_within(entries, [key], order_col)
    return (pos.where(F.col("pos") < F.floor(F.col("group_size") / 2))
            .select(key, (F.col("pos") + base).cast("string").alias("code"), "value"))
