"""UTC dates, hours and stats time text do not depend on the session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.timefmt import parse_stats_time, stats_time_text, utc_date, utc_hour

INSTANTS = [dt.datetime(2026, 3, 8, 2, 52, 50), dt.datetime(2026, 3, 2, 0, 0, 2),
            dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2026, 11, 1, 8, 30, 0)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata", "America/Sao_Paulo"])
def test_same_in_every_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        epochs = [(t.replace(tzinfo=dt.timezone.utc).timestamp(),) for t in INSTANTS]
        df = spark.createDataFrame(epochs, "e double").select(F.timestamp_seconds("e").alias("ts"))
        rows = df.select(utc_date(F.col("ts")).alias("d"),
                         utc_hour(F.col("ts")).cast("long").alias("h"),
                         stats_time_text(F.col("ts")).alias("t"),
                         parse_stats_time(stats_time_text(F.col("ts"))).cast("long").alias("back"),
                         F.col("ts").cast("long").alias("e")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for t, r in zip(INSTANTS, rows):
        assert r.d == t.date()
        assert r.h == int(t.replace(minute=0, second=0, tzinfo=dt.timezone.utc).timestamp())
        assert r.t == t.strftime("%a %b %d %H:%M:%S UTC %Y")
        assert r.back == r.e
