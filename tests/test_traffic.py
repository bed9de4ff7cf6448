"""Request-log operators against brute-force versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pulsegrid.operators import traffic as tr
from pulsegrid.operators.issues import issue_ordinals

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, ts timestamp, uid string, product_id string")


def _sessions_brute(rows, gap=dt.timedelta(minutes=30)):
    by_uid = {}
    for rid, ts, uid, pid in {r[0]: r for r in rows}.values():
        if uid is not None:
            by_uid.setdefault(uid, []).append((ts, pid))
    out = set()
    for uid, events in by_uid.items():
        events.sort()
        cur = [events[0]]
        for e in events[1:]:
            if e[0] - cur[-1][0] > gap:
                out.add((uid, cur[0][0], cur[-1][0], len(cur), len({p for _, p in cur})))
                cur = []
            cur.append(e)
        out.add((uid, cur[0][0], cur[-1][0], len(cur), len({p for _, p in cur})))
    return out


def test_sessions_match_brute_force_across_bucket_edges(spark):
    rnd = random.Random(3)
    rows, rid = [], 0
    for uid in ["crawler", "u1", "u2", None]:
        t = T0
        for _ in range(400 if uid == "crawler" else 60):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90]), seconds=rnd.randrange(60))
            rid += 1
            rows.append((rid, t, uid, str(rnd.randrange(12))))
    rows += rows[:15]  # re-delivered copies
    got = {tuple(r) for r in tr.visitor_sessions(_requests(spark, rows), bucket_seconds=600).collect()}
    assert got == _sessions_brute(rows)


def test_new_visitors_count_first_day_over_whole_log(spark):
    rows = [(1, T0, "a", "1"), (2, T0 + dt.timedelta(days=1), "a", "2"),
            (3, T0 + dt.timedelta(days=1), "b", "x"), (4, T0, None, "1")]
    got = sorted(tuple(r) for r in tr.new_visitors_per_day(_requests(spark, rows)).collect())
    assert got == [(T0.date(), 1, 1), ((T0 + dt.timedelta(days=1)).date(), 2, 1)]


def test_activity_quantiles_within_rank_tolerance(spark):
    rnd = random.Random(5)
    rows, rid = [], 0
    for v in range(500):
        for _ in range(1 + int(rnd.paretovariate(1.2))):
            rid += 1
            rows.append((rid, T0 + dt.timedelta(seconds=rid), f"v{v}", "1"))
    got = tr.visitor_activity_quantiles(_requests(spark, rows)).collect()[0]
    counts = sorted(sum(1 for r in rows if r[2] == f"v{v}") for v in range(500))
    assert got.visitors == 500 and got.max_requests == counts[-1]
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo, hi = counts[max(0, int(q * 500 - 5) - 1)], counts[min(499, int(q * 500 + 5))]
        assert lo <= value <= hi


def test_issue_ordinals_match_a_global_numbering(spark):
    rnd = random.Random(11)
    rows = [(f"i{n}", f"31{rnd.randrange(5)}") for n in range(200)]
    got = {r.issue: r.ordinal for r in issue_ordinals(
        spark.createDataFrame(rows, "issue string, first_version string")).collect()}
    order = sorted(rows, key=lambda r: r[0])
    order = sorted(order, key=lambda r: r[1], reverse=True)
    assert got == {issue: i for i, (issue, _) in enumerate(order)}


def test_traffic_source_of_referrers(spark):
    from pyspark.sql import functions as F
    cases = {None: "direct", "": "direct", "/": "internal", "/category/TVs": "internal",
             "https://Search.Example/q?s=tv": "search.example", "http://a.b:8080/x": "a.b",
             "android-app://com.x": "com.x", "not a url": "other", "//cdn.example/x": "internal"}
    rows = spark.createDataFrame([(k,) for k in cases], "r string") \
        .select("r", tr.traffic_source(F.col("r")).alias("s")).collect()
    assert {r.r: r.s for r in rows} == cases


def test_subtotals_are_found_without_shuffling_their_copies(spark):
    from collections import Counter, defaultdict
    draw = random.Random(8)
    # Made up for the test; nulls are values like any other.
    rows = [(T0 + dt.timedelta(days=draw.randrange(3)), draw.choice(["a", "b", None]), draw.choice(["x", None]),
             f"v{draw.randrange(40)}") for _ in range(500)]
    cube = tr.traffic_cube(spark.createDataFrame(rows, "ts timestamp, category string, brand string, visitor string"), tasks=3)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    views, visitors = Counter(), defaultdict(set)
    for ts, category, brand, visitor in rows:
        for n in range(8):
            whole = tuple(not n >> k & 1 for k in range(3))
            key = (*(None if w else v for w, v in zip(whole, (ts.date(), category, brand))), *whole)
            views[key] += 1
            visitors[key].add(visitor)
    assert sorted(map(str, map(tuple, cube.collect()))) == sorted(str((*k, n, len(visitors[k]))) for k, n in views.items())
    # The copies of a row are made after the visitors were dealt out, and summed up before the next exchange.
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning(visitor") == 2
