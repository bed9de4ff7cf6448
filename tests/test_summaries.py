"""Answers from stored daily sketches against exact ones."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duck
from pulsegrid.operators.summaries import daily_audiences, weekly_overlap
from pulsegrid.plans.clickstream import logging_delay_percentiles


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delay_percentiles_lie_near_the_exact_ranks(spark, data_root, scale):
    delays = defaultdict(list)
    for day, delay in duck(str(data_root / scale)).execute("""
            SELECT CAST(timezone('UTC', ts) AS DATE), (epoch_us(logged_at) - epoch_us(ts)) // 1000
            FROM (SELECT DISTINCT request_id, ts, logged_at FROM page_requests)""").fetchall():
        delays[day].append(delay)
    rows = logging_delay_percentiles(spark, str(data_root / scale)).collect()
    assert {(r.from_date, r.to_date) for r in rows} == {(a, b) for a in delays for b in delays if a <= b}
    for r in rows:
        own = sorted(x for day, found in delays.items() if r.from_date <= day <= r.to_date for x in found)
        assert r.requests == len(own) and r.p50_ms <= r.p99_ms
        for q, value in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            assert value in own
            assert sum(x < value for x in own) <= (q + 0.005) * len(own)
            assert sum(x <= value for x in own) >= (q - 0.005) * len(own)


def test_large_audiences_are_estimated_within_five_percent(spark):
    ids = spark.range(120_000).select(F.col("id").cast("string").alias("uid"), "id",
                                      F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") % 7 * 86400).alias("ts"))
    views = (ids.where("id < 80000").withColumn("category", F.lit("a"))
             .unionByName(ids.where("id >= 50000").withColumn("category", F.lit("b"))))
    (row,) = weekly_overlap(daily_audiences(views.union(views))).collect()
    assert abs(row.shared - 30_000) < 6000 and abs(row.either - 120_000) < 6000
