"""PV and UV per category and interval, continuously, from the view topic.

Events are decoded from the topic as they arrive.  Exact UV on a stream
is computed by two chained aggregations: first per (interval, category,
user) — which spreads a busy category over many state keys — and then
per (interval, category), where PV is the sum of the first stage's
counts and UV the number of its rows.  Both run in append mode under an
event-time watermark, so each interval is emitted once, when final, and
its state is then dropped.

A replay of a finite topic ends with an end-of-stream marker: a control
row far in the future that moves the watermark past every interval, so
the last intervals are emitted too.  The marker lives in its own control
folder and is written once, so restarts never emit twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.views import DEFAULT_WINDOW, decode_views, format_stats, stats_feed
from pulsegrid.sources.topics import TOPIC_LOG_SCHEMA, read_topics, to_messages
from pulsegrid.streaming.replay import WHOLE_REPLAY, ended, mark_end


@dataclass
class StatsStreamPaths:
    """Folders of one stats stream: its input, outputs and progress."""
    source: str           # topic folder read as a stream
    stats: str            # stats topic folder (messages appended)
    quarantine: str       # undecodable messages
    checkpoint: str       # progress and state of both queries
    control: str          # end-of-stream marker


def streaming_stats_feed(events: DataFrame, window: str = DEFAULT_WINDOW,
                         lateness: str = "1 day") -> DataFrame:
    """Feed rows (window_start, category, metric, value) from an event stream.

    `events` needs created_at, user, category and the boolean `_marker`;
    marker rows move the watermark but are never reported.
    """
    return stats_feed(events, window, watermark=lateness)


def _topic_sink(df: DataFrame, folder: str, checkpoint: str, trigger: dict,
                kafka: Mapping[str, str] | None):
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if kafka is not None:
        writer = (df.select(F.col("topic"), F.col("topic_partition").alias("partition"),
                            F.col("msg_key").alias("key"), F.col("payload").alias("value"))
                  .writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                  .format("kafka").options(**kafka))
        return writer.trigger(**trigger).start()
    return writer.format("parquet").option("path", folder).trigger(**trigger).start()


def start_stats_stream(spark: SparkSession, paths: StatsStreamPaths,
                       window: str = DEFAULT_WINDOW, lateness: str = "1 day",
                       topic: str = "views", trigger: dict | None = None,
                       max_files: int = 1000, rendered: bool = True,
                       kafka_in: Mapping[str, str] | None = None,
                       kafka_out: Mapping[str, str] | None = None,
                       quarantine: bool = True):
    """Start the stats query (and, if `quarantine`, the query that sets
    undecodable messages aside); returns the started queries.

    The topic is read from `paths.source` (at most `max_files` new files
    per micro-batch) or from Kafka with `kafka_in` options.  Stats go to
    `paths.stats` or, with `kafka_out`, to the Kafka topic 'stats',
    partition 0; they are text messages, or the feed's own columns if not
    `rendered`.  `trigger` is
    passed to `DataStreamWriter.trigger` (default: every 2 seconds, the
    feed's interval).
    """
    trigger = trigger or {"processingTime": "2 seconds"}
    if kafka_in is not None:
        source = read_topics(spark, topic, kafka=kafka_in, stream=True)
    else:
        reader = spark.readStream.schema(TOPIC_LOG_SCHEMA).option("maxFilesPerTrigger", max_files)
        source = reader.parquet(paths.source).where(F.col("topic") == topic)
    decoded = decode_views(source)
    events = decoded.where(F.col("reject_reason").isNull())
    feed = streaming_stats_feed(ended(spark, events.select("created_at", "user", "category"), "created_at", paths.control),
                                window, lateness)
    messages = to_messages(format_stats(feed), "stats", "message", partition=0) if rendered else feed
    started = [_topic_sink(messages, paths.stats, f"{paths.checkpoint}/stats", trigger, kafka_out)]
    if quarantine:
        rejects = (decoded.where(F.col("reject_reason").isNotNull())
                   .select("topic_partition", "msg_offset", F.col("reject_reason").alias("reason")))
        started.append(rejects.writeStream.format("parquet").outputMode("append")
                       .option("path", paths.quarantine)
                       .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
                       .trigger(**trigger).start())
    return started


def replay_stats(spark: SparkSession, paths: StatsStreamPaths, window: str = DEFAULT_WINDOW,
                 lateness: str = WHOLE_REPLAY, close: bool = True, **options) -> None:
    """Process everything in the topic folder, then (if `close`) close all
    intervals.  Safe to rerun: progress resumes from the checkpoint.

    By default intervals stay open until the end-of-stream marker, so every
    message counts, however late.  `options` go to `start_stats_stream`."""
    for q in start_stats_stream(spark, paths, window, lateness, trigger={"availableNow": True}, **options):
        q.awaitTermination()
    if close:
        mark_end(spark, paths.control)
        for q in start_stats_stream(spark, paths, window, lateness, trigger={"availableNow": True}, **options):
            q.awaitTermination()
