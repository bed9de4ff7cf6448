"""Line cleaning and positional field splitting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return.

    Plain prefix/suffix tests, no regular expressions.
    """
    no_bom = F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.left(no_bom, F.length(no_bom) - 1)).otherwise(no_bom)


def split_keep(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field.

    An empty string gives one empty field.
    """
    return F.split(text, re.escape(sep), -1)


def split_drop_trailing(text: Column, sep: str) -> Column:
    """Split on a single-character separator, dropping trailing empty fields.

    Interior empty fields stay.  A text made of separators only gives no
    fields; an empty text gives one empty field.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    stripped = F.rtrim(text, F.lit(sep))
    return (F.when((F.length(stripped) == 0) & (F.length(text) > 0),
                   F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))
