"""Learned 'also viewed' recommendations from implicit view feedback.

Visitors and products form a sparse matrix of view counts; Spark's
alternating least squares (implicit preferences) factors it in blocks
across the cluster, and each visitor gets the products with the highest
predicted preference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.keys import catalog_key
from pulsegrid.operators.ordinals import positions_in_order

# Blocks of products and groups of visitors; a task scores one group's products of one block.
BLOCKS = 4
GROUPS = 16
# Lists that are scored at once.
LISTS = 4096
SCORED = pa.schema([("user_idx", pa.int32()), ("filler", pa.bool_()), ("item", pa.int32()),
                    ("product_id", pa.int64()), ("score", pa.float64())])


def dense_ids(df: DataFrame, col: str, id_col: str, buckets: int = 1024) -> DataFrame:
    """Number the distinct values of `col` 0..n-1 without a global sort.

    Values are hashed into `buckets`; each bucket numbers its own values,
    and a table of bucket sizes gives each bucket its offset.
    """
    values = df.select(col).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    local = values.withColumn("_i", F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1)
    sizes = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    # offsets has one row per bucket, a bound fixed by `buckets`.
    return (local.join(F.broadcast(offsets), "_b")
            .select(col, (F.col("_o") + F.col("_i")).cast("int").alias(id_col)))


def view_feedback(requests: DataFrame, products: DataFrame) -> DataFrame:
    """(uid, product_id, views): distinct requests per cookie visitor and
    catalog product."""
    keyed = (requests.where(F.col("uid").isNotNull())
             .select("request_id", "uid", catalog_key(F.col("product_id")).alias("product_id"))
             .where(F.col("product_id").isNotNull())
             .distinct())
    return (keyed.join(products.select("product_id"), "product_id", "left_semi")
            .groupBy("uid", "product_id").agg(F.count(F.lit(1)).alias("views")))


def app_feedback(views: DataFrame, products: DataFrame) -> DataFrame:
    """(uid, product_id, views) of the app's known visitors and catalog products.

    A visitor's rows lie together, so that their ids compress well when they move again.
    """
    return (views.where(F.col("uid").isNotNull()).join(products.select("product_id"), "product_id", "left_semi")
            .select("uid", "product_id").repartition("uid")
            .groupBy("uid", "product_id").agg(F.count(F.lit(1)).alias("views")))


def popular_products(feedback: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, item): catalog products numbered from 1, most viewed first, without sorting them in one task."""
    views = feedback.groupBy("product_id").agg(F.sum("views").alias("_views"))
    listed = (products.select("product_id").join(views, "product_id", "left")
              .select("product_id", (-F.coalesce("_views", F.lit(0))).alias("_less")))
    return (positions_in_order(listed, ["_less", "product_id"], "_pos")
            .select("product_id", (F.col("_pos") + 1).cast("int").alias("item")))


def number_visitors(feedback: DataFrame) -> DataFrame:
    """(uid, user_idx): the visitors numbered from 0."""
    return dense_ids(feedback, "uid", "user_idx").checkpoint()


def numbered_feedback(feedback: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """(user_idx, item, product_id, views): feedback with numbers for visitors and products, unless it has them."""
    if "user_idx" in feedback.columns:
        return feedback
    return (feedback.join(users, "uid").join(items, "product_id")
            .select("user_idx", "item", "product_id", "views"))


def fit_recommender(feedback: DataFrame, items: DataFrame, rank: int = 8, max_iter: int = 5,
                    reg: float = 10.0, alpha: float = 40.0, seed: int = 42, nonnegative: bool = True,
                    users: DataFrame | None = None):
    """Fit implicit-feedback ALS on (uid, product_id, views) or, with `users`, on numbered feedback.

    `items` numbers the products, since the model takes small ids only.
    Returns (model, user index table).  The defaults were chosen on a
    held-out product per visitor: on view logs with little co-preference
    structure, strong regularisation keeps the model close to popularity
    instead of fitting noise.
    """
    from pyspark.ml.recommendation import ALS
    users = number_visitors(feedback) if users is None else users
    ratings = numbered_feedback(feedback, users, items).select(
        "user_idx", "item", F.col("views").cast("float").alias("views"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
              userCol="user_idx", itemCol="item", ratingCol="views", seed=seed,
              coldStartStrategy="nan", checkpointInterval=5, nonnegative=nonnegative)
    return als.fit(ratings), users


def popular_unseen(seen: DataFrame, items: DataFrame, pool: int) -> DataFrame:
    """(uid, product_id, item): the `pool` most popular products that each visitor has not seen.

    A visitor who saw n products looks at the first pool + n, so the work
    follows the views and nobody comes up short while products are left.
    """
    looked = seen.groupBy("uid").agg((F.count(F.lit(1)) + pool).cast("int").alias("_n"))
    open_items = (looked.withColumn("item", F.explode(F.sequence(F.lit(1), F.col("_n")))).join(items, "item")
                  .join(seen.select("uid", "product_id"), ["uid", "product_id"], "left_anti"))
    nearest = F.row_number().over(Window.partitionBy("uid").orderBy("item"))
    return open_items.withColumn("_p", nearest).where(F.col("_p") <= pool).select("uid", "product_id", "item")


def candidate_lists(seen: DataFrame, items: DataFrame, k: int, pool: int, also: DataFrame | None) -> DataFrame:
    """(user_idx, filler, wanted): the products that the model ranks for each visitor, as one list of their numbers.

    `seen` has user_idx and item.  With `also`, these are the unseen products
    from the also-viewed lists of what a visitor saw; a visitor with fewer
    than k of them has a second list, the fillers, of the `pool` most popular
    other unseen products.  Without it, those are the only list.
    """
    if also is None:
        lists = seen.withColumn("listed", F.array().cast("array<int>"))
    else:
        numbered = (also.join(items, "product_id").select("item", F.col("also_viewed_id").alias("product_id"))
                    .join(items.withColumnRenamed("item", "_also"), "product_id"))
        lists = seen.join(numbered.groupBy("item").agg(F.collect_list("_also").alias("listed")), "item", "left")
    visitors = lists.groupBy("user_idx").agg(F.collect_list("item").alias("seen"),
                                             F.flatten(F.collect_list("listed")).alias("listed"))
    related = visitors.select("user_idx", "seen", F.array_except("listed", "seen").alias("related"))
    # Products are numbered by popularity: of the first n + pool, a visitor who saw n has not seen `pool`.
    first = F.sequence(F.lit(1), F.least(F.size("seen") + pool, F.lit(items.count())))
    popular = F.slice(F.array_except(first, "seen"), 1, pool)
    fillers = F.when(F.size("related") < k, F.array_except(popular, "related"))
    both = F.array(F.struct(F.lit(False).alias("filler"), F.col("related").alias("wanted")),
                   F.struct(F.lit(True).alias("filler"), fillers.alias("wanted")))
    return related.select("user_idx", F.inline(both)).where(F.size("wanted") > 0)


def best_of_block(wanted: pa.Table, products: pa.Table, k: int) -> pa.Table:
    """The k products with the highest predicted preference from each list of `wanted`.

    `products` holds the factors of every product on the lists; one without
    factors scores 0.
    """
    number = products["item"].to_numpy()
    order = np.argsort(number)
    number, product_id = number[order], products["product_id"].to_numpy()[order]
    known = products["features"].combine_chunks()
    factors = np.zeros((len(number), len(wanted["features"][0])), np.float32)
    factors[pc.is_valid(known).to_numpy(zero_copy_only=False)] = known.flatten().to_numpy().reshape(-1, factors.shape[1])
    factors = np.ascontiguousarray(factors[order].T)
    found = []
    for part in wanted.combine_chunks().to_batches(LISTS):
        row = np.repeat(np.arange(len(part)), pc.list_value_length(part["wanted"]).to_numpy())
        place = np.searchsorted(number, part["wanted"].flatten().to_numpy())
        tastes = part["features"].flatten().to_numpy().reshape(len(part), -1)
        score = np.zeros(len(row), np.float32)
        for taste, factor in zip(tastes.T, factors):  # added in the order of the model's own predictions
            score += taste[row] * factor[place]
        best = np.lexsort((place, -score, row))
        best = best[np.arange(len(row)) - np.searchsorted(row, row) < k]
        of = pa.array(row[best])
        found.append(pa.table([part["user_idx"].take(of), part["filler"].take(of), number[place[best]],
                               product_id[place[best]], score[best].astype(np.float64)], schema=SCORED))
    return pa.concat_tables(found)


def score_lists(model, lists: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(user_idx, filler, item, product_id, score): the best k of each list and block of products.

    A score needs the factors of a visitor and of a product.  Bringing them
    together for each pair would move both once a pair.  So visitors are dealt
    into groups and products into blocks: a visitor's factors travel once for
    each block, with the part of the list that lies in it, and a product's
    once for each group.
    """
    def best(wanted: pa.Table, products: pa.Table) -> pa.Table:
        return best_of_block(wanted, products, k) if len(wanted) else SCORED.empty_table()

    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    tastes = model.userFactors.withColumnRenamed("id", "user_idx")
    wanted = (lists.join(tastes, "user_idx").withColumn("block", block)
              .withColumn("wanted", F.filter("wanted", lambda item: item % BLOCKS == F.col("block")))
              .where(F.size("wanted") > 0).withColumn("group", F.col("user_idx") % GROUPS))
    products = (items.join(model.itemFactors.withColumnRenamed("id", "item"), "item", "left")
                .withColumn("block", F.col("item") % BLOCKS)
                .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))))
    return (wanted.groupBy("group", "block").cogroup(products.groupBy("group", "block"))
            .applyInArrow(best, "user_idx int, filler boolean, item int, product_id bigint, score double"))


def recommend(model, users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10,
              pool: int = 12, also: DataFrame | None = None) -> DataFrame:
    """(uid, place, product_id, score): k products that each visitor has not seen.

    `seen` is feedback, numbered or not.  With `also`, pairs of product_id and also_viewed_id, the model ranks the
    products related to what a visitor saw, and popular ones only fill up.
    Without it, the model ranks each visitor's `pool` most popular unseen
    products.  Every visitor gets k products, or all unseen ones if those
    are fewer.  Products without views score 0.
    """
    numbered = numbered_feedback(seen, users, items).select("user_idx", "item")
    scored = score_lists(model, candidate_lists(numbered, items, k, pool, also), items, k)
    place = F.row_number().over(Window.partitionBy("user_idx").orderBy("filler", F.col("score").desc(), "item"))
    return (scored.withColumn("place", place.cast("int")).where(F.col("place") <= k).join(users, "user_idx")
            .select("uid", "place", "product_id", "score"))
