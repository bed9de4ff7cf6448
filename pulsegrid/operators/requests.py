"""Product-page requests as logged by the web tier.

A request names its product by raw URL text, which matches a catalog id
only when it is that id in plain decimal.  Re-delivered copies share a
request id and are identical, so any copy stands for the request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.keys import catalog_key, visitor_id
from pulsegrid.functions.timefmt import utc_date

# Ten minutes, the delay past which a request counts as logged late.
LATE_AFTER_MICROS = 10 * 60 * 1_000_000


def fill_anonymous(requests: DataFrame) -> DataFrame:
    """Add `visitor`: the cookie uid, or 'anon-' + md5 of the request id."""
    return requests.withColumn("visitor", visitor_id(F.col("uid"), F.col("request_id")))


def with_catalog_key(requests: DataFrame) -> DataFrame:
    """Add `catalog_id`, the bigint id the raw product text names (or null)."""
    return requests.withColumn("catalog_id", catalog_key(F.col("product_id")))


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request id, keeping `columns`.

    Copies of a request are identical rows, so the distinct rows of the
    selected columns are the requests; this runs as a hash aggregate
    combined map-side.  Select the columns first so the shuffle moves
    only what later steps use.
    """
    cols = list(dict.fromkeys(["request_id", *columns]))
    return requests.select(*cols).distinct()


def catalog_ids(products: DataFrame) -> DataFrame:
    """Just the id column of the catalog, for semi and anti joins."""
    return products.select(F.col("product_id").alias("catalog_id"))


def enrich_views(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Attach title, category and price to every request row that matches.

    An inner equi-join on the parsed id; requests whose text is not a
    plain decimal id have a null key and drop out.  Spark broadcasts a
    small catalog; for a large one the join shuffles, and adaptive
    execution splits a hot product's partition.
    """
    catalog = products.select(F.col("product_id").alias("catalog_id"),
                                                "title", "category", "price")
    return (fill_anonymous(with_catalog_key(requests))
            .join(catalog, "catalog_id")
            .select("request_id", "ts", "visitor",
                    F.col("catalog_id").alias("product_id"), "title", "category", "price"))


def unknown_product_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Request rows whose product text matches no catalog id."""
    return (with_catalog_key(requests)
            .join(catalog_ids(products), "catalog_id", "left_anti")
            .select("request_id", "ts", "uid", "product_id"))


def requested_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog rows requested at least once, unchanged.

    The requested ids are reduced to distinct values before the semi
    join, so the join sees one row per product.
    """
    ids = (with_catalog_key(requests).select("catalog_id")
           .where(F.col("catalog_id").isNotNull()).distinct()
           .withColumnRenamed("catalog_id", "product_id"))
    return products.join(ids, "product_id", "left_semi")


def late_request_report(requests: DataFrame) -> DataFrame:
    """Per UTC day of `ts`: requests, late requests and the largest delay.

    A request is late when logged more than ten minutes after it was
    served; the delay is in whole seconds, rounded down.
    """
    delay = F.unix_micros("logged_at") - F.unix_micros("ts")
    return (distinct_requests(requests, "ts", "logged_at")
            .groupBy(utc_date(F.col("ts")).alias("served_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(delay > LATE_AFTER_MICROS, True)).alias("late_requests"),
                 F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint")
                 .alias("max_delay_seconds")))
