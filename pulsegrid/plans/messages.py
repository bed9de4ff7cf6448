"""Business-message jobs: money-free senders and their text signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import messages as ops
from pulsegrid.session import scratch_path
from pulsegrid.sources.lines import ACCEPTED, write_outcomes
from pulsegrid.sources.tables import read_table
from pulsegrid.sources.text_files import parse_stage, read_lines, write_report, write_stage


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return ops.parse_messages(read_table(spark, tables, "message_lines"))


def parse_message_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted messages; short lines go to a quarantine table."""
    stored = write_outcomes(ops.bind_message_lines(read_table(spark, tables, "message_lines")),
                            scratch_path(spark, "message_lines"))
    return stored.where(F.col("outcome") == ACCEPTED).select("line_id", "sender", "text")


def sender_joined_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each sender's texts in line order joined with '~'."""
    return ops.joined_texts(_messages(spark, tables)).select("sender", "joined", "n_texts")


def money_mention_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Money mentions per sender."""
    return ops.money_mention_counts(_messages(spark, tables))


def money_free_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Senders never mentioning money, with their joined texts."""
    return ops.money_free_senders(_messages(spark, tables))


def sender_token_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted distinct texts of each money-free sender."""
    return ops.sender_token_sets(_messages(spark, tables))


def export_stage(spark: SparkSession, tables: str, name: str) -> str:
    """Stage money-free senders as '(sender,joined,0)' lines, ≤ 4 files."""
    out = scratch_path(spark, name)
    write_stage(ops.money_free_senders(_messages(spark, tables)), out,
                "sender", "joined", "n_matches", files=4)
    return out


def money_free_stage_export(spark: SparkSession, tables: str) -> DataFrame:
    """The staged lines, read back."""
    return read_lines(spark, export_stage(spark, tables, "money_free_stage"))


def counts_from_stage(spark: SparkSession, stage: str, name: str) -> DataFrame:
    """Senders per identical text set, from staged lines; lines of the
    wrong shape are written to a rejects folder."""
    parsed = parse_stage(read_lines(spark, stage))
    parsed.where(~F.col("well_formed")).select("line").write.parquet(
        scratch_path(spark, f"{name}-rejected"))
    sets = parsed.where(F.col("well_formed")).select(
        F.col("key").alias("sender"), ops.tokens_from_joined(F.col("joined")).alias("tokens"))
    return ops.signature_counts(sets)


def signature_counts_from_stage(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the money-free senders, read the lines back and count sets."""
    stage = export_stage(spark, tables, "signature_stage")
    return counts_from_stage(spark, stage, "signature_stage")


def message_signature_report(spark: SparkSession, tables: str) -> DataFrame:
    """Money-free senders per identical text set, ascending by count.

    Stages the senders, writes the report as one ordered text file, and
    returns its counts.
    """
    export_stage(spark, tables, "signature_report_stage")
    counts = ops.signature_counts(ops.sender_token_sets(_messages(spark, tables))).checkpoint()
    write_report(counts, scratch_path(spark, "signature_report"), order_by=["n_senders", "signature"])
    return counts


def message_template_report(spark: SparkSession, tables: str) -> DataFrame:
    """Templates behind the messages, with how many texts and senders use them."""
    return ops.message_templates(_messages(spark, tables))


# Jobs of this module, by name.
JOBS = (
    "message_template_report",
    "parse_message_lines",
    "sender_joined_texts",
    "money_mention_counts",
    "money_free_senders",
    "sender_token_sets",
    "money_free_stage_export",
    "signature_counts_from_stage",
    "message_signature_report",
)
