"""From raw documents to a sharded training mix, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns the documents it
keeps.  `run` writes every stage's result before the next one reads it, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import decontaminate, language, mixture, sharding, simhash
from pulsegrid.llm.columns import free_name
from pulsegrid.llm.queries import SHARDS, weighted_by_label
from pulsegrid.llm.secrets import row_key
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those in none of the labelled languages.

    The latter's letter patterns are less than half as likely as in usual
    texts of the language that comes nearest.  Null and empty texts go; rows
    that repeat are judged alike.
    """
    found, score, fit = (free_name(docs, name) for name in ("_lang", "_score", "_fit"))
    judged = language.identify_language(docs, language.fit_language_model(docs), "text", found, score, fit)
    return judged.where(F.col(fit) >= 0.5).select(*docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Null and empty texts are copies of each other; of rows that repeat one
    stays; a row without id stays only where no copy of it has one.
    """
    return simhash.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, keep or drop whole documents so that sources meet their weights.

    A null source is one of its own.  Documents without a word add nothing
    and go; rows equal in id and text are taken alike.  Texts are left out
    of all joins and sorts but the last join.
    """
    key = row_key("doc_id", "text")
    slim = docs.select(key.alias("key"), "doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    mixed = mixture.mix_sources(weighted_by_label(slim, read_table(spark, tables_dir, "labels")), quality_col="weight")
    return mixture.apply_mixture(docs, mixed, key)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the shard of each document: that of its id, or of its text where the id is null."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", known_languages),
    ("near copies", single_copies),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's stored result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
