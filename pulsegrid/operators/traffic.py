"""Page views (PV) and unique visitors (UV) from the request log.

A view is a distinct request whose product text names a catalog product.
Copies are removed once, on the request id, after the cheap key filter
and with only the needed columns, and every aggregate is combined
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.keys import catalog_key, visitor_id
from pulsegrid.functions.timefmt import utc_date, utc_hour
from pulsegrid.operators.requests import distinct_requests

# Thirty minutes of inactivity end a visitor session.
SESSION_GAP_SECONDS = 30 * 60


def catalog_views(requests: DataFrame, products: DataFrame,
                  product_columns: tuple[str, ...] = ("category",),
                  request_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct requests that name a catalog product, with `visitor`.

    Returns request_id, ts, uid, visitor, product_id (bigint), any extra
    `request_columns` and the requested catalog columns.
    """
    keyed = (requests.select("request_id", "ts", "uid", *request_columns,
                             catalog_key(F.col("product_id")).alias("product_id"))
             .where(F.col("product_id").isNotNull()))
    views = distinct_requests(keyed, "ts", "uid", *request_columns, "product_id")
    catalog = products.select("product_id", *product_columns)
    return (views.join(catalog, "product_id")
            .withColumn("visitor", visitor_id(F.col("uid"), F.col("request_id"))))


def daily_category_pv_uv(views: DataFrame) -> DataFrame:
    """PV and exact UV per UTC day and category (null category included)."""
    return (views.groupBy(utc_date(F.col("ts")).alias("view_date"), "category")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.count_distinct("visitor").alias("uv")))


def approx_daily_category_uv(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact PV with a HyperLogLog++ UV estimate per day and category."""
    return (views.groupBy(utc_date(F.col("ts")).alias("view_date"), "category")
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.approx_count_distinct("visitor", rsd).cast("double").alias("uv_estimate")))


def hourly_product_views(views: DataFrame) -> DataFrame:
    """Views and distinct visitors per UTC hour and product."""
    return (views.groupBy(utc_hour(F.col("ts")).alias("hour_start"), "product_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct("visitor").alias("visitors")))


def product_view_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per named product id (catalog not yet applied)."""
    keyed = (requests.select("request_id", catalog_key(F.col("product_id")).alias("product_id"))
             .where(F.col("product_id").isNotNull()))
    return (distinct_requests(keyed, "product_id")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("views")))


def top_products_per_category(requests: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed products of each category, ties by product id.

    Views are counted per product before the catalog join, so the join
    and the ranking window see one row per viewed product.
    """
    counts = product_view_counts(requests)
    ranked = (counts.join(products.where(F.col("category").isNotNull())
                          .select("product_id", "category", "title"), "product_id")
              .withColumn("place", F.row_number().over(
                  Window.partitionBy("category")
                  .orderBy(F.col("views").desc(), F.col("product_id"))).cast("int")))
    return (ranked.where(F.col("place") <= k)
            .select("category", "place", "product_id", "title", "views"))


def rolling_category_uv(views: DataFrame, days: int = 7) -> DataFrame:
    """PV and UV per category over the trailing `days` days, for each day.

    A visitor counts from a view until `days` days later.  Days that follow
    each other more closely merge into one run, so a visitor adds one at the
    run's start and takes it back at its end; running sums over the few rows
    per (category, day) then give the counts.  Only days on which the
    category itself has views are reported.
    """
    per_visitor = (views.where(F.col("category").isNotNull())
                   .groupBy(utc_date(F.col("ts")).alias("day"), "category", "visitor")
                   .agg(F.count(F.lit(1)).alias("n")))
    own_days = Window.partitionBy("category", "visitor").orderBy("day")
    apart = lambda earlier, later: F.coalesce(F.date_diff(later, earlier) > days, F.lit(True)).cast("int")
    marked = (per_visitor.withColumn("_starts", apart(F.lag("day").over(own_days), F.col("day")))
              .withColumn("_ends", apart(F.col("day"), F.lead("day").over(own_days))))
    change = lambda day, pv, uv, seen: F.struct(day.alias("view_date"), pv.alias("pv"), uv.alias("uv"),
                                                F.lit(seen).alias("seen"))
    changes = marked.select("category", F.inline(F.array(
        change(F.col("day"), F.col("n"), F.col("_starts"), True),
        change(F.date_add("day", days), -F.col("n"), -F.col("_ends"), False))))
    daily = (changes.groupBy("category", "view_date")
             .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"), F.max("seen").alias("seen")))
    so_far = Window.partitionBy("category").orderBy("view_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.select("view_date", "category", F.sum("pv").over(so_far).alias("pv_7d"),
                         F.sum("uv").over(so_far).alias("uv_7d"), "seen")
            .where("seen").drop("seen"))


def known_visitor_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Distinct requests that carry a cookie uid."""
    return distinct_requests(requests.where(F.col("uid").isNotNull()), "uid", *columns)


def weekly_retention(requests: DataFrame) -> DataFrame:
    """How many of each week's first-time visitors come back in later weeks.

    Works on distinct (visitor, Monday) pairs, so a visitor's window holds
    one row per active week.
    """
    monday = F.next_day(F.date_sub(utc_date(F.col("ts")), 7), "Mon")
    weeks = requests.where(F.col("uid").isNotNull()).select("uid", monday.alias("_week")).distinct()
    counts = (weeks.withColumn("cohort_week", F.min("_week").over(Window.partitionBy("uid")))
              .groupBy("cohort_week", "_week").agg(F.count(F.lit(1)).alias("visitors")))
    # Everyone in a cohort is active in its first week.
    size = F.first("visitors").over(Window.partitionBy("cohort_week").orderBy("_week"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_week", (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("week_number"),
                    "cohort_size", "visitors", (F.col("visitors") / F.col("cohort_size")).alias("retention")))


def new_visitors_per_day(requests: DataFrame) -> DataFrame:
    """Active and first-time cookie visitors per UTC day.

    Works on distinct (visitor, day) pairs, so the per-visitor window
    holds at most one row per active day, however busy the visitor.
    """
    days = (requests.where(F.col("uid").isNotNull())
            .select("uid", utc_date(F.col("ts")).alias("view_date")).distinct())
    first = F.min("view_date").over(Window.partitionBy("uid"))
    return (days.withColumn("_first", first)
            .groupBy("view_date")
            .agg(F.count(F.lit(1)).alias("active_visitors"),
                 F.count(F.when(F.col("view_date") == F.col("_first"), True))
                 .alias("new_visitors")))


def visitor_activity_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: active visitors, approximate p50/p90/p99 and max of
    requests per visitor.

    Quantiles come from mergeable sketches with relative rank error
    1/accuracy, built map-side, so no day's counts meet in one task.
    """
    per_visitor = (known_visitor_requests(requests, "ts")
                   .groupBy(utc_date(F.col("ts")).alias("view_date"), "uid")
                   .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (per_visitor.groupBy("view_date")
            .agg(F.count(F.lit(1)).alias("visitors"), q.alias("_q"),
                 F.max("n").alias("max_requests"))
            .select("view_date", "visitors",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"),
                    "max_requests"))


def heavy_products(requests: DataFrame, products: DataFrame,
                   min_share: float = 0.01) -> DataFrame:
    """Catalog products taking at least `min_share` of all counted views.

    Views are counted per product map-side; the total is the sum of the
    per-product counts, used as a scalar subquery.
    """
    counts = product_view_counts(requests).join(
        products.select("product_id"), "product_id", "left_semi")
    total = counts.select(F.sum("views")).scalar()
    return (counts.where(F.col("views") >= F.lit(min_share) * total)
            .select("product_id", F.col("views").cast("double").alias("views_estimate")))


def session_products(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                     bucket_seconds: int = 3600) -> DataFrame:
    """What each session of a cookie visitor asked for: one row or more per
    (uid, session_start, session_end, product_id), with how many `requests`.

    A session is a run of requests at most `gap_seconds` apart, in event
    time.  A busy visitor (a crawler) must not land in one task, so requests
    are first cut at fixed time buckets: within each (uid, bucket) a window
    splits the rows into segments at gaps.  Segments (a few per visitor
    and bucket) are then chained across bucket edges by a second window.
    The per-segment product table feeds both the chain and the result, so it
    is checkpointed once to the shared folder rather than computed twice.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    reqs = (known_visitor_requests(requests, "ts", "product_id")
            .withColumn("_bucket", F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds))))
    in_bucket = Window.partitionBy("uid", "_bucket").orderBy("ts")
    prev = F.lag("ts").over(in_bucket)
    starts = F.when(prev.isNull() | (F.col("ts") > prev + gap), F.col("ts"))
    seg = reqs.withColumn("_start", starts).withColumn(
        "_seg", F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    parts = (seg.groupBy("uid", "_bucket", "_seg", "product_id")
             .agg(F.max("ts").alias("_end"), F.count(F.lit(1)).alias("requests"))).checkpoint()
    segments = parts.groupBy("uid", "_bucket", "_seg").agg(F.max("_end").alias("_end"))
    by_start = Window.partitionBy("uid").orderBy("_seg")
    prev_end = F.lag("_end").over(by_start)
    chained = (segments
               .withColumn("_new", F.when(prev_end.isNull() | (F.col("_seg") > prev_end + gap),
                                          F.col("_seg")))
               .withColumn("session_start", F.max("_new").over(
                   by_start.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("session_end", F.max("_end").over(Window.partitionBy("uid", "session_start"))))
    return (parts.join(chained.drop("_end", "_new"), ["uid", "_bucket", "_seg"])
            .select("uid", "session_start", "session_end", "product_id", "requests"))


def visitor_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                     bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of each cookie visitor, see `session_products`."""
    return (session_products(requests, gap_seconds, bucket_seconds)
            .groupBy("uid", "session_start", "session_end")
            .agg(F.sum("requests").cast("bigint").alias("requests"), F.count_distinct("product_id").alias("products")))


def traffic_cube(views: DataFrame, tasks: int = 8) -> DataFrame:
    """PV and exact UV by UTC day, category and brand, with every subtotal.

    Views are first counted per visitor and finest group.  Then `tasks` tasks
    each hold some visitors with all they saw, and find there which subtotals
    a visitor belongs to, so the eight copies of a row are never shuffled.
    A column that a subtotal runs over is null and has its flag set.
    """
    flags = {"view_date": "all_dates", "category": "all_categories", "brand": "all_brands"}
    cells = (views.select(utc_date(F.col("ts")).alias("view_date"), "category", "brand", "visitor")
             .groupBy("visitor", *flags).agg(F.count(F.lit(1)).alias("_views")).repartition(tasks, "visitor"))
    subtotals = F.array(*(F.struct(
        *(F.when(F.lit(bool(n >> k & 1)), F.col(c)).alias(c) for k, c in enumerate(flags)),
        *(F.lit(not n >> k & 1).alias(flag) for k, flag in enumerate(flags.values()))) for n in range(8)))
    names = [*flags, *flags.values()]
    per_visitor = (cells.select("visitor", "_views", F.inline(subtotals))
                   .groupBy("visitor", *names).agg(F.sum("_views").alias("_views")))
    return per_visitor.groupBy(*names).agg(F.sum("_views").alias("pv"), F.count(F.lit(1)).alias("uv"))


# Scheme and host of an absolute URL.
URL_HOST = r"\A[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:@]+)"


def traffic_source(referrer):
    """Where a request came from: 'direct' (no referrer), 'internal' (a
    path on the shop itself), the lower-cased host of an absolute URL, or
    'other'."""
    host = F.lower(F.regexp_extract(referrer, URL_HOST, 1))
    return (F.when(referrer.isNull() | (referrer == ""), F.lit("direct"))
            .when(referrer.startswith("/"), F.lit("internal"))
            .when(host != "", host)
            .otherwise(F.lit("other")))


def traffic_source_views(requests: DataFrame, products: DataFrame) -> DataFrame:
    """PV and UV per UTC day, traffic source and product category.

    Counts the same views as the daily category report (distinct
    requests naming a catalog product), split by the referrer's source.
    """
    views = catalog_views(requests, products, request_columns=("referrer",))
    return (views.groupBy(utc_date(F.col("ts")).alias("view_date"),
                          traffic_source(F.col("referrer")).alias("source"), "category")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("visitor").alias("uv")))


# User agents that announce an automated client.
BOT_AGENT = r"(?i)(bot|crawler|spider)"


def crawler_visitors(requests: DataFrame, products: DataFrame,
                     min_catalog_share: float = 0.2) -> DataFrame:
    """Cookie visitors that look automated.

    A visitor is flagged when any of its requests carries a bot user
    agent, or when it requested at least `min_catalog_share` of the
    catalog's products.  Returns uid, distinct requests, distinct catalog
    products, their share of the catalog and the bot-agent flag.
    """
    reqs = distinct_requests(requests.where(F.col("uid").isNotNull()), "uid", "product_id",
                             "user_agent")
    per_visitor = reqs.groupBy("uid").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max(F.coalesce(F.col("user_agent").rlike(BOT_AGENT), F.lit(False))).alias("bot_agent"))
    catalog = products.select("product_id")
    viewed = (reqs.select("uid", catalog_key(F.col("product_id")).alias("product_id"))
              .where(F.col("product_id").isNotNull()).distinct()
              .join(catalog, "product_id", "left_semi")
              .groupBy("uid").agg(F.count(F.lit(1)).alias("products")))
    size = products.select(F.count(F.lit(1))).scalar()
    out = (per_visitor.join(viewed, "uid", "left")
           .withColumn("products", F.coalesce("products", F.lit(0)).cast("bigint"))
           .withColumn("catalog_share", F.col("products") / size))
    return (out.where(F.col("bot_agent") | (F.col("catalog_share") >= min_catalog_share))
            .select("uid", "requests", "products", "catalog_share", "bot_agent"))
