"""Catalog keys and visitor ids."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from pulsegrid.functions.keys import catalog_key, visitor_id


def test_only_plain_decimal_names_a_product(spark):
    texts = ["7", "07", " 7", "7 ", "７", "7;", "-12", "12?ref=home", "", "0", "00",
             "99999999999999999999", "7\n", "abc", "undefined", "%20"]
    got = dict(spark.createDataFrame([(t,) for t in texts], "t string")
               .select("t", catalog_key(F.col("t")).alias("k")).collect())
    assert got == {t: (int(t) if t in ("7", "0") else None) for t in texts}


def test_visitor_is_uid_or_stable_hash(spark):
    rows = (spark.createDataFrame([(1, "u"), (12, None), (13, "")], "request_id bigint, uid string")
            .select(visitor_id(F.col("uid"), F.col("request_id")).alias("v")).collect())
    assert [r.v for r in rows] == ["u", "anon-" + hashlib.md5(b"12").hexdigest(), ""]
