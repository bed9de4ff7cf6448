"""Line cleaning, both split modes and catalog keys against a Python model."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsegrid.functions.keys import catalog_key
from pulsegrid.functions.text import clean_line, split_drop_trailing, split_keep

ALPHABET = st.sampled_from(["a", "7", "0", "~", "\t", ",", "\r", "\ufeff", " ", "元", "-"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def clean_model(s: str) -> str:
    if s.startswith("\ufeff"):
        s = s[1:]
    return s[:-1] if s.endswith("\r") else s


def keep_model(s: str, sep: str) -> list[str]:
    return s.split(sep)


def drop_model(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def key_model(s: str):
    return int(s) if re.fullmatch(r"0|[1-9][0-9]{0,18}", s) and int(s) < 2 ** 63 else None


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_text_functions_match_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t", clean_line(F.col("t")).alias("c"),
        split_keep(clean_line(F.col("t")), "~").alias("k"),
        split_drop_trailing(clean_line(F.col("t")), "\t").alias("d"),
        split_drop_trailing(clean_line(F.col("t")), ",").alias("dc"),
        catalog_key(F.col("t")).alias("key")).collect()
    for r in rows:
        c = clean_model(r.t)
        assert r.c == c
        assert r.k == keep_model(c, "~")
        assert r.d == drop_model(c, "\t")
        assert r.dc == drop_model(c, ",")
        assert r.key == key_model(r.t)
