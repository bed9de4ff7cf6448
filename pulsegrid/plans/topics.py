"""View-topic jobs: reading, decoding, de-duplicating, windowed stats,
replay, and the two streaming jobs (publish and stats)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import views as ops
from pulsegrid.operators.timelines import running
from pulsegrid.session import scratch_path
from pulsegrid.sources import topics
from pulsegrid.sources.tables import read_table, stream_path
from pulsegrid.streaming.publish import start_publisher
from pulsegrid.streaming.replay import feed_in_steps
from pulsegrid.streaming.stats import StatsStreamPaths, replay_stats

# Topics the reader subscribes to, space-separated.
READ_TOPICS = "views views-canary"
# Steps in which the log reaches the watermarked job, in order of arrival.
REPLAY_STEPS = 4
# The replay: topic, partition, and the offset after which to read.
REPLAY_TOPIC, REPLAY_PARTITION, REPLAY_AFTER = "views", 0, 1199


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "view_topic_log")


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return ops.decoded_events(_log(spark, tables))


def read_view_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of the listed topics with key and value as text."""
    return topics.as_text(topics.subscribe(_log(spark, tables), READ_TOPICS))


def decode_view_events(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded view events; undecodable messages go to a quarantine."""
    decoded = ops.decode_views(_log(spark, tables).where(F.col("topic") == "views"))
    out = scratch_path(spark, "view_events")
    marked = (decoded.withColumn("outcome", F.when(F.col("reject_reason").isNull(), "decoded")
                                 .otherwise("rejected"))
              .select("topic_partition", "msg_offset", "created_at", "user", "action",
                      "product_id", "category", F.col("reject_reason").alias("reason"), "outcome"))
    marked.write.partitionBy("outcome").parquet(out)
    back = spark.read.schema(marked.schema).parquet(out)
    return (back.where(F.col("outcome") == "decoded")
            .select("topic_partition", "msg_offset", "created_at", "user", "action",
                    "product_id", "category"))


def topic_retry_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """One row per surviving message with the number of copies."""
    return ops.retry_survivors(_log(spark, tables))


def windowed_category_pv(spark: SparkSession, tables: str) -> DataFrame:
    """Views per category per 2-second interval."""
    return ops.windowed_pv(_events(spark, tables))


def windowed_category_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct users per category per 2-second interval."""
    return ops.windowed_uv(_events(spark, tables))


def category_stats_feed(spark: SparkSession, tables: str) -> DataFrame:
    """PV and UV as one tagged feed."""
    return ops.stats_feed(_events(spark, tables))


def format_stats_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The feed rendered as '(time,category,metric,n)' messages."""
    return ops.format_stats(ops.stats_feed(_events(spark, tables)))


def topic_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Partition 0 of 'views' after offset 1199 (or all, if out of range)."""
    return topics.replay_partition(_log(spark, tables), REPLAY_TOPIC, REPLAY_PARTITION,
                                   REPLAY_AFTER)


def stats_topic_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the stats messages in order, then replay their topic from
    the consumer's last position."""
    folder = scratch_path(spark, "stats_topic")
    order = ["window_start", "metric", "category"]
    topics.append_in_order(ops.format_stats(ops.stats_feed(_events(spark, tables)), *order), folder, "stats",
                           "message", order)
    log = spark.read.schema(topics.TOPIC_LOG_SCHEMA).parquet(folder)
    return (topics.replay_partition(log, "stats", REPLAY_PARTITION, REPLAY_AFTER)
            .select("msg_offset", F.col("value").alias("message")))


def stats_paths(spark: SparkSession, source: str) -> StatsStreamPaths:
    """Fresh output folders for one stats stream over `source`."""
    root = scratch_path(spark, "view_stats")
    return StatsStreamPaths(source=source, stats=f"{root}/stats",
                            quarantine=f"{root}/quarantine",
                            checkpoint=f"{root}/checkpoint", control=f"{root}/control")


def view_stats_stream(spark: SparkSession, tables: str, **options) -> DataFrame:
    """Replay the view topic through the streaming stats job; the stats
    topic's messages, read back."""
    paths = stats_paths(spark, stream_path(tables, "view_topic_log"))
    replay_stats(spark, paths, **options)
    stats = spark.read.schema(topics.TOPIC_LOG_SCHEMA).parquet(paths.stats)
    return stats.select(F.col("payload").cast("string").alias("message"))


def step_of_arrival(log: DataFrame, steps: int = REPLAY_STEPS) -> DataFrame:
    """Add `_part`: in which of `steps` equal spans of time a message arrived.

    A message arrives when the newest one up to its offset was created, so
    late ones come with those around them.
    """
    rows = log.withColumn("_arrived", F.unix_micros("created_at")).withColumn("_range", F.floor(F.col("msg_offset") / 65536))
    arrived = running(rows, ["topic", "topic_partition"], "_range", ["msg_offset"], "_arrived", F.max)
    low, high = (log.select(F.unix_micros(end("created_at"))).scalar() for end in (F.min, F.max))
    part = F.floor((F.col("_arrived") - low) * steps / (high - low + 1))
    return arrived.withColumn("_part", part.cast("int")).select(*log.columns, "_part")


def watermarked_category_pv_uv(spark: SparkSession, tables: str, lateness: str = "10 minutes") -> DataFrame:
    """The streaming stats job on a log that arrives in steps, all partitions side by side.

    Messages of an interval that ended more than `lateness` before the newest
    message of the earlier steps are dropped.  Returns (window_start,
    category, pv, uv)."""
    source = scratch_path(spark, "view_log_steps")
    paths = stats_paths(spark, source)
    options = {"lateness": lateness, "rendered": False, "quarantine": False}
    feed_in_steps(step_of_arrival(_log(spark, tables)), F.col("_part"), source,
                  lambda: replay_stats(spark, paths, close=False, **options))
    replay_stats(spark, paths, **options)
    feed = spark.read.schema("window_start timestamp, category string, metric string, value bigint").parquet(paths.stats)
    return (feed.groupBy("window_start", "category")
            .pivot("metric", ["PV", "UV"]).agg(F.first("value"))
            .withColumnRenamed("PV", "pv").withColumnRenamed("UV", "uv"))


def view_event_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish matching requests as view events through the streaming
    publisher; the published messages, read back."""
    root = scratch_path(spark, "view_publish")
    q = start_publisher(spark, stream_path(tables, "page_requests"), read_table(spark, tables, "products"),
                        f"{root}/topic", f"{root}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    published = spark.read.schema(topics.TOPIC_LOG_SCHEMA).parquet(f"{root}/topic")
    return published.select("topic", "topic_partition",
                            topics.utf8_text(F.col("payload")).alias("payload"))


# Jobs of this module, by name.
JOBS = (
    "read_view_topic",
    "decode_view_events",
    "topic_retry_dedupe",
    "windowed_category_pv",
    "windowed_category_uv",
    "category_stats_feed",
    "format_stats_messages",
    "topic_replay",
    "stats_topic_replay",
    "view_stats_stream",
    "watermarked_category_pv_uv",
    "view_event_publish",
)
