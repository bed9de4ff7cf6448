"""Positions within groups equal a whole-group numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pulsegrid.operators.dictionary import first_half_codes
from pulsegrid.operators.ordinals import positions_within


def test_positions_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [(i, "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}") for i in range(3000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "line_id bigint, key string")
    got = {(r.key, r.line_id): (r.pos, r.group_size)
           for r in positions_within(df, ["key"], "line_id", bucket_width=64).collect()}
    expected = {}
    for key in {k for _, k in rows}:
        ids = sorted(i for i, k in rows if k == key)
        for pos, i in enumerate(ids):
            expected[(key, i)] = (pos, len(ids))
    assert got == expected


def test_first_half_codes(spark):
    rows = [(i, "a", f"v{i}") for i in range(5)] + [(10, "b", "only")] + \
           [(20, "c", "x"), (21, "c", "x")]
    got = sorted(tuple(r) for r in first_half_codes(
        spark.createDataFrame(rows, "line_id bigint, key string, value string")).collect())
    assert got == [("a", "100", "v0"), ("a", "101", "v1"), ("c", "100", "x")]
