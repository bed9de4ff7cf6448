"""Joins along time, skylines and row histories against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from pulsegrid.operators.history import read_history, record_load, rows_at
from pulsegrid.operators.timelines import as_of_join, covering_counts, not_beaten

T0 = 1_772_000_000


def frame(spark, rows, columns):
    """Rows whose columns named t... hold seconds after a fixed time."""
    df = spark.createDataFrame(rows, columns)
    return df.select(*(F.timestamp_seconds(F.col(c) + T0).alias(c) if c.startswith("t") else F.col(c) for c in df.columns))


@pytest.mark.parametrize("bucket", [1, 50, 10_000])
def test_as_of_join_finds_the_latest_event(spark, bucket):
    draw = random.Random(bucket)
    key = lambda: draw.choice(["hot", "hot", "hot", "a", "b", None])
    points = [(k, key(), draw.choice([None, *range(400)])) for k in range(200)] + [(0, "hot", 5)] * 2
    events = [(key(), draw.choice([None, *range(0, 400, 7)]), draw.randrange(50)) for _ in range(150)]
    found = as_of_join(frame(spark, points, "id int, k string, t bigint"), frame(spark, events, "k string, t bigint, n int"),
                       ["k"], "t", "t", {"n": "latest"}, bucket)
    expected = Counter()
    for i, k, t in points:
        before = [(u, n) for own, u, n in events if None not in (k, t, own, u) and own == k and u <= t]
        expected[i, k, t, max(before)[1] if before else None] += 1
    got = found.select("id", "k", (F.unix_seconds("t") - T0), "latest")
    assert spark_rows(got) == expected


@pytest.mark.parametrize("bucket", [1, 50, 10_000])
def test_points_know_how_many_intervals_hold_them(spark, bucket):
    draw = random.Random(bucket)
    key = lambda: draw.choice(["hot", "hot", "a", None])
    points = [(k, key(), draw.randrange(300)) for k in range(200)]
    intervals = [(key(), a, draw.choice([a, a + draw.randrange(200)])) for a in draw.choices(range(300), k=150)] + [("a", 5, None)]
    found = covering_counts(frame(spark, points, "id int, k string, t bigint"),
                            frame(spark, intervals, "k string, t1 bigint, t2 bigint"), ["k"], "t", "t1", "t2", "n", bucket)
    expected = Counter((i, k, t, sum(k is not None and own == k and b is not None and a <= t <= b for own, a, b in intervals))
                       for i, k, t in points)
    assert spark_rows(found.select("id", "k", (F.unix_seconds("t") - T0), "n")) == expected


def test_intervals_reach_their_points_without_a_shuffle_of_their_own(spark):
    # Made up for the test: two short intervals, one over several buckets, and points that lack a key or a time.
    points = frame(spark, [("a", 5), ("a", 5), ("a", 4000), ("a", 9000), ("a", None), (None, 5), ("b", 5)], "k string, t bigint")
    intervals = frame(spark, [("a", 1, 5), ("a", 5, 5), ("a", 3, 8000), ("b", 6, 7)], "k string, t1 bigint, t2 bigint")
    found = covering_counts(points, intervals, ["k"], "t", "t1", "t2", "n")
    assert found.columns == ["k", "t", "n"]
    assert spark_rows(found.select("k", F.unix_seconds("t") - T0, "n")) == Counter(
        {("a", 5, 3): 2, ("a", 4000, 1): 1, ("a", 9000, 0): 1, ("a", None, 0): 1, (None, 5, 0): 1, ("b", 5, 0): 1})
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}
    assert moved == {"k, _bucket", "k"}


def test_only_items_that_none_beats_stay(spark):
    draw = random.Random(3)
    maybe = lambda n: draw.choice([None, *range(n)]) if draw.random() < 0.1 else draw.randrange(n)
    rows = [(k, draw.choice(["x", "y"]), maybe(60), maybe(30)) for k in range(300)] + [(900, None, 0, 99)]
    known = [r for r in rows if None not in r]
    expected = Counter(r for r in known if not any(o[1] == r[1] and o[2] < r[2] and o[3] > r[3] for o in known))
    assert spark_rows(not_beaten(spark.createDataFrame(rows, "id int, g string, price int, views int"), "g", "price", "views")) == expected


def test_history_gives_back_every_load(spark, tmp_path):
    draw = random.Random(9)
    folder, loads, columns = f"{tmp_path}/history", [], "id int, name string, price int"
    for load in range(1, 6):
        rows = [(k, draw.choice(["a", "b", None]), draw.choice([1, None])) for k in range(40) if draw.random() < 0.7] if load != 4 else []
        loads.append(rows)
        record_load(spark.createDataFrame(rows, columns), folder, load, "id")
    # A load that is recorded again changes nothing.
    record_load(spark.createDataFrame(loads[-1], columns), folder, 5, "id")
    history = read_history(spark, folder).checkpoint()
    for load, rows in enumerate(loads, 1):
        assert spark_rows(rows_at(history, load, ["id", "name", "price"])) == Counter(rows)
    for r in history.collect():
        before = dict((x[0], x) for x in loads[r.valid_from - 2]) if r.valid_from > 1 else {}
        assert r.began == ("changed" if r.id in before else "added") and before.get(r.id) != (r.id, r.name, r.price)
        assert r.ended == (None if r.valid_to is None else
                           "changed" if r.id in {x[0] for x in loads[r.valid_to - 1]} else "removed")
