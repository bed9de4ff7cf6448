"""Streaming jobs on tables stored as folders that take several micro-batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from pulsegrid.plans import clickstream, topics
from pulsegrid.sources.tables import read_table


def split_table(spark, tables, folder, name, order, files=4):
    """Store a table as a folder of files, cut by `order`."""
    df = read_table(spark, tables, name)
    df.repartitionByRange(files, order).write.parquet(f"{folder}/{name}.parquet")


def test_stats_replay_drops_no_message_over_many_batches(spark, tiny, tmp_path):
    split_table(spark, tiny, tmp_path, "view_topic_log", "msg_offset")
    streamed = topics.view_stats_stream(spark, str(tmp_path), max_files=1)
    assert spark_rows(streamed) == spark_rows(topics.format_stats_messages(spark, tiny).select("message"))


def test_publisher_reads_a_folder_table(spark, tiny, tmp_path):
    split_table(spark, tiny, tmp_path, "page_requests", "request_id")
    read_table(spark, tiny, "products").write.parquet(f"{tmp_path}/products.parquet")
    published = topics.view_event_publish(spark, str(tmp_path)).select("payload")
    assert spark_rows(published) == spark_rows(clickstream.encode_view_events(spark, tiny).select("payload"))


def test_watermark_drops_only_late_messages(spark, tmp_path):
    # Messages are made up: a long and a short partition over the same hours, and one message an hour late.
    at = lambda minute: f"2026-03-02 {10 + minute // 60}:{minute % 60:02}:00"
    rows = [(0, k, at(k)) for k in range(160)] + [(1, 7 + k, at(40 * k)) for k in range(4)] + [(0, 160, at(30))]
    event = '{"user":"u","action":"view","productId":"1","productType":"books"}'
    log = spark.createDataFrame([(*r, event) for r in rows], "p int, msg_offset bigint, t string, text string")
    log.select(F.lit("views").alias("topic"), F.col("p").alias("topic_partition"), "msg_offset",
               F.lit(None).cast("binary").alias("msg_key"), F.encode("text", "UTF-8").alias("payload"),
               F.to_timestamp("t").alias("created_at")).repartition(5).write.parquet(f"{tmp_path}/view_topic_log.parquet")
    views = lambda lateness: topics.watermarked_category_pv_uv(spark, str(tmp_path), lateness).agg(F.sum("pv")).first()[0]
    assert views("10 minutes") == 164
    assert views("3 hours") == 165


def test_any_character_survives_stage_and_report(spark):
    from pulsegrid.sources.text_files import parse_report, parse_stage
    # Odd texts are made up for the test.
    lines = spark.createDataFrame([("(a,x\ry z,3)",)], "line string")
    assert [tuple(r)[1:] for r in parse_stage(lines).collect()] == [("a", "x\ry z", 3, True)]
    report = spark.createDataFrame([("a\rb\t7",)], "line string")
    assert [tuple(r) for r in parse_report(report, ["name", "n"]).collect()] == [("a\rb", "7")]
