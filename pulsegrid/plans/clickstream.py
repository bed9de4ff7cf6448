"""Clickstream and catalog jobs over the request log and the catalog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import catalog as cat
from pulsegrid.operators import requests as req
from pulsegrid.operators import summaries
from pulsegrid.operators import timelines
from pulsegrid.operators import traffic as tr
from pulsegrid.operators.sql import sql_query
from pulsegrid.operators.views import encode_views, matched_requests
from pulsegrid.session import scratch_path
from pulsegrid.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "title", "category", "price", "brand"]
BRAND_INTEREST = """
    SELECT brand, count(*) AS products, count(viewed) AS viewed_products, coalesce(sum(views), 0) AS views
    FROM products LEFT JOIN (
        SELECT product_id AS viewed, count(DISTINCT request_id) AS views FROM page_requests GROUP BY product_id)
      ON viewed = CAST(product_id AS STRING)
    WHERE price >= :min_price AND price < :max_price
    GROUP BY brand"""


# Requests whose subtotals one task finds.
CUBE_TASK_ROWS = 50_000


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "page_requests")


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def daily_category_pv_uv(spark: SparkSession, tables: str) -> DataFrame:
    """PV and UV per product category per UTC day."""
    views = tr.catalog_views(_requests(spark, tables), _products(spark, tables))
    return tr.daily_category_pv_uv(views)


def approx_daily_category_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Daily PV and sketch-estimated UV per category."""
    views = tr.catalog_views(_requests(spark, tables), _products(spark, tables))
    return tr.approx_daily_category_uv(views)


def hourly_product_views(spark: SparkSession, tables: str) -> DataFrame:
    """Views and visitors per catalog product per UTC hour."""
    views = tr.catalog_views(_requests(spark, tables), _products(spark, tables), ())
    return tr.hourly_product_views(views)


def top_products_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most viewed products per category."""
    return tr.top_products_per_category(_requests(spark, tables), _products(spark, tables))


def rolling_7day_category_uv(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-day PV and UV per category and day."""
    views = tr.catalog_views(_requests(spark, tables), _products(spark, tables))
    return tr.rolling_category_uv(views, 7)


def new_visitors_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Active and first-time cookie visitors per day."""
    return tr.new_visitors_per_day(_requests(spark, tables))


def visitor_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of cookie visitors split at 30 minutes of inactivity."""
    return tr.visitor_sessions(_requests(spark, tables))


def visitor_activity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Daily approximate quantiles of requests per visitor."""
    return tr.visitor_activity_quantiles(_requests(spark, tables))


def approx_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products with at least 1% of all views."""
    return tr.heavy_products(_requests(spark, tables), _products(spark, tables))


def traffic_source_views(spark: SparkSession, tables: str) -> DataFrame:
    """PV and UV per day, traffic source (direct, internal, referring
    host) and category."""
    return tr.traffic_source_views(_requests(spark, tables), _products(spark, tables))


def crawler_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Cookie visitors with a bot user agent or covering 20% of the catalog."""
    return tr.crawler_visitors(_requests(spark, tables), _products(spark, tables))


def fill_anonymous_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Every request with a visitor id."""
    return req.fill_anonymous(_requests(spark, tables)).select("request_id", "visitor")


def enrich_views(spark: SparkSession, tables: str) -> DataFrame:
    """Matched requests with title, category and price."""
    return req.enrich_views(_requests(spark, tables), _products(spark, tables))


def unknown_product_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests whose product is not in the catalog."""
    return req.unknown_product_requests(_requests(spark, tables), _products(spark, tables))


def dedupe_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The request log without re-delivered copies, written as a table."""
    requests = _requests(spark, tables)
    out = scratch_path(spark, "requests_deduped")
    req.distinct_requests(requests, *requests.columns).write.parquet(out)
    return spark.read.parquet(out).select(*requests.columns)


def late_request_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: requests, late-logged requests and the largest delay."""
    return req.late_request_report(_requests(spark, tables))


def encode_view_events(spark: SparkSession, tables: str) -> DataFrame:
    """Matched requests rendered as JSON view events."""
    return encode_views(matched_requests(_requests(spark, tables), _products(spark, tables)))


def products_by_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog rows of every product requested at least once."""
    return req.requested_products(_requests(spark, tables), _products(spark, tables)).select(*PRODUCT_COLUMNS)


def category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted product ids per category."""
    return cat.category_index(_products(spark, tables))


def catalog_members(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct categories of the catalog."""
    return cat.catalog_members(_products(spark, tables))


def load_catalog(products: DataFrame, root: str) -> DataFrame:
    """Store one JSON document per product under `root`, replacing the
    previous load as a whole, and rebuild the index sets from the stored
    documents.  Returns the stored catalog read back."""
    spark = products.sparkSession
    docs_path = f"{root}/documents"
    cat.catalog_documents(products).select("value").write.mode("overwrite").text(docs_path)
    loaded = cat.documents_to_products(spark.read.option("lineSep", "\n").text(docs_path))
    cat.category_index(loaded).write.mode("overwrite").parquet(f"{root}/category_index")
    cat.catalog_members(loaded).write.mode("overwrite").parquet(f"{root}/catalog_members")
    return loaded


def catalog_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the catalog as JSON documents with rebuilt index sets."""
    return load_catalog(_products(spark, tables), scratch_path(spark, "catalog"))


def product_list_load(spark: SparkSession, tables: str) -> DataFrame:
    """Number a product list that has no ids in list order, and load it."""
    order = ["category", "title", "price", "brand"]
    listed = _products(spark, tables).select(*order)
    return load_catalog(cat.number_products(listed, order), scratch_path(spark, "product_list"))


def weekly_visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors of each weekly cohort that return in each later week."""
    return tr.weekly_retention(_requests(spark, tables))


def sql_brand_interest(spark: SparkSession, tables: str, sql: str = BRAND_INTEREST,
                       min_price: str = "100.00", max_price: str = "500.00") -> DataFrame:
    """Answer SQL over the catalog and the request log; by default, which
    brands draw views within a price range."""
    return sql_query(spark, sql, {"products": _products(spark, tables), "page_requests": _requests(spark, tables)},
                     {"min_price": Decimal(min_price), "max_price": Decimal(max_price)})


def traffic_cube(spark: SparkSession, tables: str) -> DataFrame:
    """PV and UV by day, category and brand, with every subtotal."""
    requests = _requests(spark, tables)
    views = tr.catalog_views(requests, _products(spark, tables), product_columns=("category", "brand"))
    return tr.traffic_cube(views, tasks=1 + requests.count() // CUBE_TASK_ROWS)


def best_value_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products that no other in their category beats on both price and views."""
    counts = tr.product_view_counts(_requests(spark, tables))
    products = (_products(spark, tables).select("product_id", "category", "price").join(counts, "product_id", "left")
                .withColumn("views", F.coalesce("views", F.lit(0))))
    return timelines.not_beaten(products, "category", "price", "views")


def _stored(summary: DataFrame, name: str) -> DataFrame:
    """Write a summary by day and read it back."""
    folder = scratch_path(summary.sparkSession, name)
    summary.write.partitionBy("day").parquet(folder)
    return summary.sparkSession.read.schema(summary.schema).parquet(folder)


def category_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors that two categories share in a week, estimated from stored daily sketches."""
    views = tr.catalog_views(_requests(spark, tables), _products(spark, tables))
    return summaries.weekly_overlap(_stored(summaries.daily_audiences(views), "audiences"))


def logging_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 99th percentile of the logging delay of every range of days, from stored daily sketches."""
    return summaries.delays_of_ranges(_stored(summaries.daily_delays(_requests(spark, tables)), "delays"))


# Jobs of this module, by name.
JOBS = (
    "traffic_cube",
    "best_value_products",
    "category_audience_overlap",
    "logging_delay_percentiles",
    "product_list_load",
    "weekly_visitor_retention",
    "sql_brand_interest",
    "daily_category_pv_uv",
    "approx_daily_category_uv",
    "hourly_product_views",
    "top_products_per_category",
    "rolling_7day_category_uv",
    "new_visitors_per_day",
    "visitor_sessions",
    "visitor_activity_quantiles",
    "approx_top_products",
    "traffic_source_views",
    "crawler_visitors",
    "fill_anonymous_visitors",
    "enrich_views",
    "unknown_product_requests",
    "dedupe_requests",
    "late_request_report",
    "encode_view_events",
    "products_by_ids",
    "category_index",
    "catalog_members",
    "catalog_load",
)
