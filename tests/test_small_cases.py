"""Small hand-worked cases for installs, issues, messages, lookups and streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulsegrid.operators import issues, messages, requests as req


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.log", t) for i, t in enumerate(texts)],
                                 "line_id bigint, source_file string, line string")


def test_issue_timeline(spark):
    rows = [("app1", "01", "311988", "NPE", "com.example.A", 5, 2),
            ("app1", "01", "311988", "NPE", "com.example.A", 3, 1),
            ("app1", "02", "311988", "NPE", "com.example.A", 1, 1),
            ("app1", "01", "312010", "NPE", "com.example.A", 2, 2),
            ("app1", "01", "312010", "OOM", "com.example.B", 4, 1),
            ("app1", "01", "312085", "OOM", "com.example.B", 9, 9),
            ("app1", "01", "312010", "OOM", "org.other.C", 9, 9),
            ("app2", "01", "312010", "OOM", "com.example.B", 9, 9)]
    crashes = spark.createDataFrame(
        rows, "bizid string, osid string, version string, ctype string, summary string, pv int, uv int")
    rollup = issues.issue_rollup(crashes)
    assert rollup.count() == 7
    merged = rollup.where((F.col("osid") == "01") & (F.col("version") == "311988")).first()
    assert (merged.pv, merged.uv, merged.tip) == (8, 3, "8|3")
    terms = issues.filter_issues(rollup, "app1", "com.example", "311988", "312085")
    assert terms.count() == 4
    versions = {r.version: r.ordinal for r in issues.version_ordinals(terms).collect()}
    assert versions == {"311988": 0, "312010": 1}
    ords = issues.issue_ordinals(issues.issue_first_version(terms))
    assert {r.issue: r.ordinal for r in ords.collect()} == {"com.example.B|OOM": 0, "com.example.A|NPE": 1}
    series = issues.version_series(issues.issue_version_cells(terms, ords, issues.version_ordinals(terms)))
    got = {r.name: [tuple(c) for c in r.data] for r in series.collect()}
    assert got == {"311988": [(1, 0, 1), (1, 0, 1)], "312010": [(0, 1, 2), (1, 1, 2)]}


def test_message_signatures(spark):
    # Sender numbers and texts made up for the test.
    texts = [("k1", "b"), ("k1", "a"), ("k1", "b"), ("k2", "a"), ("k2", "b"), ("k3", "10元"),
             ("k3", "5.5元"), ("k3", "a"), ("k4", "元")]
    msgs = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(texts)],
                                 "line_id bigint, sender string, text string")
    joined = {r.sender: r for r in messages.joined_texts(msgs).collect()}
    assert joined["k1"].joined == "b~a~b"
    assert {k: r.n_matches for k, r in joined.items()} == {"k1": 0, "k2": 0, "k3": 2, "k4": 0}
    free = {r.sender for r in messages.money_free_senders(msgs).collect()}
    assert free == {"k1", "k2", "k4"}
    counts = {r.signature: r.n_senders for r in
              messages.signature_counts(messages.sender_token_sets(msgs)).collect()}
    assert counts == {"元": 1, "a~b": 2}


def test_catalog_lookup_matches_exact_decimal_text(spark):
    products = spark.createDataFrame([(7, "cam", "Cameras", None)],
                                     "product_id bigint, title string, category string, price decimal(12,2)")
    requests = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2), None, t) for i, t in enumerate(["7", "07", "99", "abc"])],
        "request_id bigint, ts timestamp, uid string, product_id string")
    assert [r.request_id for r in req.enrich_views(requests, products).collect()] == [0]
    assert sorted(r.product_id for r in req.unknown_product_requests(requests, products).collect()) == \
        ["07", "99", "abc"]


def test_an_issue_that_comes_back_has_two_spans(spark):
    seen = [("p", v, s) for s, versions in (("b", "123"), ("a", "1245")) for v in versions] + [("q", "4", "b"), ("p", "1", "b")]
    crashes = spark.createDataFrame([(b, v, s, "t", 1, 1) for b, v, s in seen] + [("p", "35", None, "t", 1, 1)],
                                    "bizid string, version string, summary string, ctype string, pv int, uv int")
    got = sorted(tuple(r) for r in issues.issue_release_spans(crashes).collect())
    # p's releases are 1, 2, 3, 4 and 5; the row without a summary adds none.
    assert got == [("p", "a|t", 0, 0, 2, "1", "2", 2), ("p", "a|t", 0, 3, 5, "4", "5", 2),
                   ("p", "b|t", 1, 0, 3, "1", "3", 4), ("q", "b|t", 0, 0, 1, "4", "4", 1)]
