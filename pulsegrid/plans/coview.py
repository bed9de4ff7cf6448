"""Co-view jobs: 'also viewed' lists, co-view clusters, learned recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import coview as ops
from pulsegrid.operators import recommend as rec
from pulsegrid.sources.tables import read_table


def also_viewed_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Ten products most often viewed by the same visitors, per product."""
    return ops.also_viewed(read_table(spark, tables, "page_requests"),
                           read_table(spark, tables, "products"))


def coview_product_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected clusters of products linked by five or more co-visitors."""
    return ops.coview_components(read_table(spark, tables, "page_requests"),
                                 read_table(spark, tables, "products"))


NO_RECOMMENDATIONS = "uid string, place int, product_id bigint, score double"


def also_viewed_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten learned recommendations of unseen products per cookie visitor (ALS),
    drawn from the also-viewed lists of what they saw."""
    products = read_table(spark, tables, "products")
    feedback = rec.view_feedback(read_table(spark, tables, "page_requests"), products).checkpoint()
    if feedback.isEmpty():
        return spark.createDataFrame([], NO_RECOMMENDATIONS)
    return recommend_related(feedback, products, 20)


def app_view_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten learned recommendations per visitor of the app, whose tastes show
    in what they view; drawn from the also-viewed lists of their products."""
    products = read_table(spark, tables, "products")
    feedback = rec.app_feedback(read_table(spark, tables, "app_views"), products).checkpoint()
    return recommend_by_taste(feedback, products)


def recommend_by_taste(feedback: DataFrame, products: DataFrame, listed: int = 20) -> DataFrame:
    """Recommendations from (uid, product_id, views) with co-preference in it.

    `listed` products are taken from each also-viewed list.  The model's
    settings were chosen on the last new product of each visitor.  Without
    feedback there is nothing to recommend."""
    if feedback.isEmpty():
        return feedback.sparkSession.createDataFrame([], NO_RECOMMENDATIONS)
    return recommend_related(feedback, products, listed, rank=32, reg=1.0, alpha=5.0, nonnegative=False)


def recommend_related(feedback: DataFrame, products: DataFrame, listed: int, **settings) -> DataFrame:
    """Recommendations by a model with these settings, from also-viewed lists of `listed` products.

    Visitors and products are numbered once for all steps, since their ids
    are longer than the rest of a row.
    """
    items = rec.popular_products(feedback, products).checkpoint()
    users = rec.number_visitors(feedback)
    seen = rec.numbered_feedback(feedback, users, items).checkpoint()
    also = ops.top_coviews(seen.select(F.col("user_idx").alias("uid"), "product_id"), listed)
    model, users = rec.fit_recommender(seen, items, users=users, **settings)
    return rec.recommend(model, users, items, seen, also=also)


# Jobs of this module, by name.
JOBS = (
    "also_viewed_pairs",
    "coview_product_components",
    "also_viewed_recommendations",
    "app_view_recommendations",
)
