"""Mixing of sources to target weights, in whole epochs and a weighted rest.

A source that should give more than it holds is read in complete epochs
first.  What is then left of its budget is a weighted sample without
replacement (Efraimidis-Spirakis): each document draws an exponential key
that its quality weight scales, and the source is taken in key order until
the running sum of sizes fills the budget.

The running sum does not put a source into one task: keys fall into many
buckets, sums run within a bucket, and a small table holds what lies before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are divided by ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["_missing", "_source"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Add `target` to the sources' sizes.

    Sources in the order of their names, a missing name last, take the
    weights in turn.  They share the sum of all sizes by weight; a target
    stops at `most_epochs` times its source's size, and what that leaves is
    shared out again.  Sources are few against documents but not bounded:
    they are numbered by ranges of names, not in one task.
    """
    ranged = sizes.repartitionByRange(*SOURCE).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*SOURCE)) - 1 + F.col("_before")
    weight = F.array(*map(F.lit, weights))[F.pmod(place, F.lit(len(weights))).cast("int")]
    limit = F.col("source_size") * most_epochs
    numbered = (ranged.join(parts, "_part").withColumn("_weight", weight)
                .select(*SOURCE, "source_size", "_weight", limit.alias("_limit"))).checkpoint()
    level, full = 0.0, -1
    while True:
        # The level of one unit of weight, with the sources full at the last level out.
        over = F.col("_limit") <= F.lit(level) * F.col("_weight")
        total = numbered.agg(
            F.sum("source_size").alias("size"), F.count_if(over).alias("full"),
            F.sum(F.when(over, F.col("_limit"))).alias("given"), F.sum(F.when(~over, F.col("_weight"))).alias("open")
        ).first()
        if total["full"] == full or not total["open"]:
            break
        full = total["full"]
        level = (total["size"] - (total["given"] or 0)) / total["open"]
    return numbered.select(*SOURCE, "source_size",
                           F.least(F.col("_limit").cast("double"), F.lit(level) * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                quality_col: str | None = None, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3,
                buckets: int = 1024, seed: int = 0) -> DataFrame:
    """The documents, all columns unchanged, with source_size, target and taken.

    `taken` is how much of a document the mix takes, repeats counted; the
    sum over a source is its target rounded to a whole number.  The last
    document of a budget is taken in part.  Documents with a higher
    `quality_col` come earlier in the part of a source that is sampled; a
    missing or non-positive value counts as 1.  A null source is a source of
    its own, a null or negative size is 0.  Keys depend on id, source and
    size only, so reruns agree; rows equal in these share their places.
    """
    names = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    quality = F.lit(1.0) if quality_col is None else F.col(quality_col).cast("double")
    drawn = (F.pmod(F.xxhash64(id_col, source_col, size_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = (docs.select(
        F.struct(*names).alias("_doc"), F.col(id_col).alias("_id"), F.col(source_col).isNull().alias("_missing"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
        F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("bigint").alias("_size"),
        (-F.log(drawn) / F.when(quality > 0, quality).otherwise(1.0)).alias("_key"))
             # Equal shares of keys for documents of weight 1.
             .withColumn("_bucket", F.floor((1 - F.exp(-F.col("_key"))) * buckets)))
    sums = sized.groupBy(*SOURCE, "_bucket").agg(F.sum("_size").alias("_sum")).checkpoint()
    targets = source_targets(sums.groupBy(*SOURCE).agg(F.sum("_sum").alias("source_size")), weights, most_epochs)
    earlier = Window.partitionBy(*SOURCE).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
               .join(targets, SOURCE))
    within = Window.partitionBy(*SOURCE, "_bucket").orderBy("_key", "_id", "_size").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("_size").over(within), F.lit(0))
    budget = F.round("target").cast("bigint")
    epochs = F.floor(budget / F.nullif("source_size", F.lit(0)))
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("_size") + F.greatest(F.least(rest - before, F.col("_size")), F.lit(0))
    return (sized.join(offsets, [*SOURCE, "_bucket"])
            .select("_doc.*", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("bigint").alias("taken")))


def apply_mixture(docs: DataFrame, mixed: DataFrame, key: Column, key_col: str = "key", size_col: str = "size") -> DataFrame:
    """One row of `docs`, all columns unchanged, for each time the mix takes it, always whole.

    `mixed` comes from `mix_sources` over slim rows of the same documents,
    which `key_col` names as `key` names the documents; so texts are moved
    once, to meet the outcome.  The last document of a budget is taken once
    more or left, whichever comes nearer to the target, so a source misses it
    by half a document at most.  Rows with one key are taken alike.
    """
    times = F.round(F.col("taken") / F.greatest(F.col(size_col), F.lit(1))).cast("int")
    wanted = mixed.groupBy(F.col(key_col).alias("_key")).agg(F.max(times).alias("_times")).where(F.col("_times") > 0)
    return (docs.select(key.alias("_key"), F.struct("*").alias("_doc")).join(wanted, "_key")
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*"))
