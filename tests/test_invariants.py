"""Laws the jobs must keep, checked on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsegrid.operators import requests as req, traffic
from pulsegrid.plans import clickstream
from pulsegrid.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "AggregateInPandas")


def test_enriched_and_unknown_split_the_requests(spark, odd):
    r, p = read_table(spark, odd, "page_requests"), read_table(spark, odd, "products")
    assert req.enrich_views(r, p).count() + req.unknown_product_requests(r, p).count() == r.count()


def test_uv_never_exceeds_pv(spark, odd):
    daily = clickstream.daily_category_pv_uv(spark, odd)
    assert daily.where(F.col("uv") > F.col("pv")).count() == 0
    rolling = clickstream.rolling_7day_category_uv(spark, odd)
    joined = rolling.join(daily, ["view_date", "category"])
    assert joined.where(F.col("uv_7d") < F.col("uv")).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, tiny):
    r, p = read_table(spark, tiny, "page_requests"), read_table(spark, tiny, "products")
    one = traffic.daily_category_pv_uv(traffic.catalog_views(r.coalesce(1), p))
    many = traffic.daily_category_pv_uv(traffic.catalog_views(r.repartition(13), p.repartition(3)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_joined_texts_do_not_depend_on_input_partitioning(spark, odd):
    from pulsegrid.operators import messages
    parsed = messages.parse_messages(read_table(spark, odd, "message_lines"))
    one = messages.joined_texts(parsed.coalesce(1), block=8)
    many = messages.joined_texts(parsed.repartition(11, "text"), block=8)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
