"""Publish product-page requests as view events on the views topic.

The request log is read as a stream; each micro-batch is joined with the
(static) catalog, encoded, and appended to topic 'views', partition 0,
with no key.  Progress lives in the checkpoint, so a restart after a
stop neither repeats nor skips requests (the file sink commits each
batch exactly once).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.views import matched_requests, view_payload
from pulsegrid.sources.topics import to_messages

REQUEST_SCHEMA = ("request_id bigint, ts timestamp, uid string, product_id string, "
                  "user_agent string, referrer string, logged_at timestamp")


def view_messages(requests: DataFrame, products: DataFrame, topic: str = "views") -> DataFrame:
    """One keyless message on `topic`, partition 0, per matching request
    row (copies included); created_at is the request's log time, so a
    replay produces the same messages."""
    matched = matched_requests(requests, products)
    payloads = matched.select("logged_at", view_payload().alias("payload"))
    return to_messages(payloads, topic, "payload", partition=0, created_col="logged_at")


def _ordered_kafka_batch(kafka_out: Mapping[str, str]):
    """Publish one micro-batch to Kafka in log-time order.

    All messages go to one topic partition, which is a single ordered log,
    so the batch is sorted by log time and written by one task.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.orderBy("created_at").coalesce(1)
         .select(F.col("topic"), F.col("topic_partition").alias("partition"),
                 F.col("msg_key").alias("key"), F.col("payload").alias("value"))
         .write.format("kafka").options(**kafka_out).save())
    return publish


def start_publisher(spark: SparkSession, requests_source: str, products: DataFrame,
                    topic_folder: str, checkpoint: str,
                    trigger: dict | None = None, max_files: int = 1000,
                    kafka_out: Mapping[str, str] | None = None):
    """Start the publishing stream from a folder of request files.

    At most `max_files` new files are taken per micro-batch, in arrival
    order.  Messages go
    to `topic_folder` (a file sink: each batch committed exactly once), or
    to Kafka with `kafka_out` options, each batch in log-time order (at
    least once: a batch retried after a failure may publish again).  The
    default trigger runs every 2 seconds.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files)
    messages = view_messages(reader.parquet(requests_source), products)
    trigger = trigger or {"processingTime": "2 seconds"}
    if kafka_out is not None:
        return (messages.writeStream.foreachBatch(_ordered_kafka_batch(kafka_out))
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    return (messages.writeStream.format("parquet").outputMode("append")
            .option("path", topic_folder).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())
