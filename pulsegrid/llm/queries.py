"""Jobs that apply the corpus operators to whole tables.

Each takes (spark, tables_dir) and returns one row per document, with texts
and files reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import (decontaminate, language, mixture, periodic, prefix_trie, quality_model,
                           quality_rules, repeats, secrets, sharding, simhash, token_store)
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import read_table

SHARDS = [f"shard-{k:02d}" for k in range(64)]


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document keeps once passages of earlier documents are removed."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of each document and the smallest id among its near copies."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits between the two."""
    leaks = decontaminate.find_leaks(read_table(spark, tables_dir, "documents"),
                                     read_table(spark, tables_dir, "benchmark"))
    return leaks.withColumnRenamed("found_item", "item_id")


def _remainder(divisor: int) -> Column:
    """Deals documents into fixed parts by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document; a third is held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _remainder(3) == 1
    model = quality_model.fit_quality_model(docs, read_table(spark, tables_dir, "labels"), use=~held_out)
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model, out_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth is held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _remainder(5) == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model, score_col="score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    measures = quality_rules.measure(read_table(spark, tables_dir, "documents")).checkpoint()
    judged = quality_rules.judge(measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good_chance") >= 0.5)).alias("kept"),
                         "good_chance")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    return (mixture.mix_sources(weighted_by_label(docs, read_table(spark, tables_dir, "labels")),
                                quality_col="weight")
            .select("doc_id", "size", "source_size", "target", "taken"))


def weighted_by_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents labelled good weigh 2, those labelled bad a half, others 1."""
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("_good"))
    weight = F.when(F.col("_good") == 1, 2.0).when(F.col("_good") == 0, 0.5).otherwise(1.0)
    return docs.join(good, "doc_id", "left").withColumn("weight", weight).drop("_good")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to, out of 64."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts, places, and how many look live."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs)
    order = F.array_position(F.array(*(F.lit(k.name) for k in secrets.BASE + secrets.PREFIXED)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "kind", "end")
    base = [k.name for k in secrets.BASE]
    per_text = found.groupBy("text_key").agg(
        *(F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in base),
        F.collect_list(F.when(F.col("kind").isin(base), span)).alias("base"), F.collect_list(span).alias("all"),
        F.count_if("live").alias("n_live"))
    rows = docs.select("doc_id", secrets.row_key("doc_id", "text").alias("text_key"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return rows.join(per_text, "text_key", "left").select(
        "doc_id", *(count(f"n_{name}") for name in base),
        F.sha2(F.coalesce(secrets.spans_text(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(secrets.spans_text(F.col("all")), F.lit("")).alias("spans"), count("n_live"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, and digests.

    Of equally long runs the one that starts first counts, then the one with
    the smaller period.
    """
    found = periodic.find_runs(docs.select("doc_id", "text")).drop("text")
    # The greatest struct has the greatest length, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise("")
    return (found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_top.col2")).alias("start"),
        F.col("_top.length").alias("length"), (-F.col("_top.col3")).alias("period"),
        F.floor(1000 * F.col("_top.length") / -F.col("_top.col3")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token ids and read them back: where each starts, its length and checksum.

    By default the lower-casing word tokenizer of the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "token-files")
    written = read_table(spark, tables_dir, "documents")
    token_store.write_token_files(written, folder, file, end_id=2, words_apart=True)
    rows = (token_store.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")).checkpoint()
    return token_store.with_starts(rows).select("doc_id", "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversation prefixes with what each subtree could save, and a
    digest of the conversations that end at each node."""
    paths = prefix_trie.conversation_paths(turns).checkpoint()
    ends = prefix_trie.digest_of_ids(prefix_trie.conversation_ends(paths, conversations))
    return (prefix_trie.prefix_trie(paths, conversations).join(ends, prefix_trie.NODE, "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop(*prefix_trie.NODE))
