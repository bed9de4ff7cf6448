"""Money mentions, joined texts and token sets on small inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsegrid.operators import messages as ops


# Every sender and text in these tests is made up.
def _msgs(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, sender string, text string")


def test_money_mentions_need_ascii_digits_next_to_yuan(spark):
    texts = ["97.27元", "１０元", "50 元", "元", "200元 and 3元", "RMB 20", ""]
    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(ops.money_mentions(F.col("t")).alias("n")).collect()]
    assert got == [1, 0, 0, 0, 2, 0, 0]


def test_joined_texts_follow_line_order_across_blocks(spark):
    rows = [(i * 7, "s", f"t{i}") for i in range(40)] + [(3, "r", ""), (5, "r", "x")]
    got = {r.sender: r for r in ops.joined_texts(_msgs(spark, rows), block=16).collect()}
    assert got["s"].joined == "~".join(f"t{i}" for i in range(40))
    assert got["s"].n_texts == 40
    assert got["r"].joined == "~x"


def test_token_sets_ignore_trailing_empty_texts(spark):
    rows = [(1, "a", "x"), (2, "a", ""), (3, "a", "y"), (4, "a", ""),   # '' before y: kept
            (5, "b", "x"), (6, "b", ""),                               # trailing '': ignored
            (7, "c", ""), (8, "c", ""),                                # all empty: empty set
            (9, "d", "pay 5元"), (10, "d", "x")]                       # mentions money: out
    got = {r.sender: r.tokens for r in ops.sender_token_sets(_msgs(spark, rows)).collect()}
    assert got == {"a": ["", "x", "y"], "b": ["x"], "c": []}
    counts = {r.signature: r.n_senders for r in ops.signature_counts(
        ops.sender_token_sets(_msgs(spark, rows))).collect()}
    assert counts == {"~x~y": 1, "x": 1, "": 1}


def test_tokens_from_joined_match_token_sets(spark):
    cases = {"x~~y~": ["", "x", "y"], "": [""], "~": [], "~a": ["", "a"], "b~a~b": ["a", "b"]}
    got = dict(spark.createDataFrame([(k,) for k in cases], "j string")
               .select("j", ops.tokens_from_joined(F.col("j")).alias("t")).collect())
    assert got == cases
