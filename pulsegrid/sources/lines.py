"""Raw delimited log lines bound to fixed, positional records.

A log line carries no header or quoting.  It is cleaned (one byte-order
mark and one trailing carriage return dropped), split on its separator,
and bound by position.  Lines with too few fields are not errors of the
job: they are set aside, with their line id, in a quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.text import clean_line, split_drop_trailing, split_keep

ACCEPTED = "accepted"
REJECTED = "rejected"


def bind_fields(lines: DataFrame, sep: str, names: Sequence[str],
                keep_trailing_empty: bool = True, line_col: str = "line",
                carry: Sequence[str] = ("line_id", "source_file"),
                positions: Sequence[int] | None = None) -> DataFrame:
    """Split each line and bind fields to `names`.

    Field i (from 0) is bound to names[i], or to the positions given in
    `positions` (e.g. (0, 2) to skip a middle field).  Returns `carry`
    columns, the bound fields (null when the line is short), `n_fields`
    and `outcome` ('accepted' when the line reaches the last bound
    position, else 'rejected').  Extra fields are ignored.

    The record is built once per line behind a one-row generator, so
    later filters on its fields are not rewritten into repeated splits
    of the raw line.
    """
    text = clean_line(F.col(line_col))
    fields = split_keep(text, sep) if keep_trailing_empty else split_drop_trailing(text, sep)
    positions = list(positions) if positions is not None else list(range(len(names)))
    if len(positions) != len(names):
        raise ValueError("one position per name")
    split = lines.select(*carry, fields.alias("_fields"))
    n_fields = F.size("_fields")
    ok = n_fields >= max(positions) + 1
    record = F.struct(
        *[F.when(ok, F.col("_fields")[i]).alias(name) for i, name in zip(positions, names)],
        n_fields.alias("n_fields"),
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"))
    return split.select(*carry, F.inline(F.array(record)))


def accepted(bound: DataFrame, names: Sequence[str], key: str = "line_id",
             on_error: str = "drop") -> DataFrame:
    """The accepted records: key column plus the bound fields.

    `on_error` says what happens to short lines here: 'drop' leaves them
    out (write them with `write_outcomes` to keep a quarantine), 'fail'
    stops the job at the first one, naming its line id.
    """
    if on_error == "fail":
        check = (F.when(F.col("outcome") == REJECTED,
                        F.raise_error(F.format_string("line %d has %d fields, needs %d",
                                                      F.col("line_id"), F.col("n_fields"),
                                                      F.lit(len(names)))))
                 .otherwise(F.lit(True)))
        return bound.where(check).select(key, *names)
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return bound.where(F.col("outcome") == ACCEPTED).select(key, *names)


def rejected(bound: DataFrame) -> DataFrame:
    """The quarantined lines: line id, source file and field count."""
    return (bound.where(F.col("outcome") == REJECTED)
            .select("line_id", "source_file", "n_fields"))


def write_outcomes(bound: DataFrame, path: str) -> DataFrame:
    """Write accepted records and quarantined lines in one pass.

    The table is partitioned by `outcome`, so the input is scanned once
    and readers of either side read only their own files.  Returns the
    stored table; its schema is given, since an empty one has no files.
    """
    bound.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return bound.sparkSession.read.schema(bound.schema).parquet(path)


def read_log_files(spark, path: str) -> DataFrame:
    """Raw text log files as (line_id, source_file, line).

    Lines are split on '\\n' only, so a carriage return stays in the line
    for `clean_line` to drop.  line_id grows with the line's position
    within its file, because each file split is read in order by one
    task; it is unique but not dense.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("line")))
