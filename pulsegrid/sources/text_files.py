"""Plain text outputs: ordered reports and staged '(key,joined,n)' lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text outputs are split on '\n' only when read back, so a carriage
# return inside a value survives the round trip.
LINE_SEP = "\n"

# A staged line: '(' key ',' joined ',' digits ')'.  The key holds no
# comma; the joined text may.
STAGE_LINE = r"(?s)\A\(([^,]*),(.*),([0-9]+)\)\z"


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column],
                 sep: str = "\t", files: int = 1) -> None:
    """Write rows as delimited text with no header or quoting, in order.

    The sort is a distributed range sort; only the final, already
    aggregated rows are merged into `files` files, keeping the order.
    Fails when `path` exists.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                              for c in df.columns])
    (df.orderBy(*order_by).select(line.alias("value"))
     .coalesce(files).write.mode("errorifexists")
     .option("lineSep", LINE_SEP).text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output, as column `line`."""
    return (spark.read.option("lineSep", LINE_SEP).text(path)
            .withColumnRenamed("value", "line"))


def parse_report(lines: DataFrame, names: Sequence[str], sep: str = "\t") -> DataFrame:
    """Split report lines back into named string columns.

    Every column after the first is split off from the right, so the
    first column may itself contain the separator.
    """
    quoted = re.escape(sep)
    tail = quoted.join([f"([^{quoted}]*)"] * (len(names) - 1))
    pattern = rf"(?s)\A(.*){quoted}{tail}\z" if len(names) > 1 else r"(?s)\A(.*)\z"
    return lines.select(*[F.regexp_extract("line", pattern, i + 1).alias(name)
                          for i, name in enumerate(names)])


def write_stage(df: DataFrame, path: str, key: str, joined: str, count: str,
                files: int = 4) -> None:
    """Save rows as '(key,joined,n)' lines in at most `files` files.

    A final shuffle into `files` partitions (rather than a coalesce) keeps
    the stage that builds the rows fully parallel.  Fails when `path`
    exists.
    """
    line = F.format_string("(%s,%s,%d)", F.col(key), F.col(joined), F.col(count))
    (df.select(line.alias("value")).repartition(files)
     .write.mode("errorifexists").option("lineSep", LINE_SEP).text(path))


def parse_stage(lines: DataFrame) -> DataFrame:
    """Parse staged lines whole.

    Returns key, joined, n and `well_formed`; the key runs to the first
    comma, n is the digits before the closing ')', and joined is all in
    between, commas included.
    """
    ok = F.col("line").rlike(STAGE_LINE)
    return lines.select(
        "line",
        F.when(ok, F.regexp_extract("line", STAGE_LINE, 1)).alias("key"),
        F.when(ok, F.regexp_extract("line", STAGE_LINE, 2)).alias("joined"),
        F.when(ok, F.regexp_extract("line", STAGE_LINE, 3).cast("bigint")).alias("n"),
        ok.alias("well_formed"),
    )
