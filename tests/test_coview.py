"""Co-view operators: the heavy-visitor path against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from compare import diff, duck, duck_rows, spark_rows
from pulsegrid.operators import coview
from pulsegrid.operators import recommend
from pulsegrid.plans.reference import reference_sql
from pulsegrid.sources.tables import read_table


@pytest.mark.parametrize("max_light", [3, 12, 40])
def test_also_viewed_with_many_heavy_visitors(spark, data_root, max_light):
    tables = str(data_root / "sf0.01")
    got = coview.also_viewed(read_table(spark, tables, "page_requests"),
                             read_table(spark, tables, "products"), max_light=max_light)
    a, b = spark_rows(got), duck_rows(duck(tables), reference_sql("also_viewed_pairs"))
    assert a == b, diff(a, b)


@pytest.mark.parametrize("max_light", [3, 40])
def test_components_with_many_heavy_visitors(spark, data_root, max_light):
    tables = str(data_root / "sf0.01")
    got = coview.coview_components(read_table(spark, tables, "page_requests"),
                                   read_table(spark, tables, "products"), max_light=max_light)
    a, b = spark_rows(got), duck_rows(duck(tables), reference_sql("coview_product_components"))
    assert a == b, diff(a, b)


def test_busy_visitors_send_lists_instead_of_pairs(spark):
    """Twelve made-up crawlers, each with its own half of the catalog."""
    from pyspark.sql import functions as F
    draw = np.random.default_rng(4)
    saw = draw.random((12, 1500)) < 0.5
    pairs = spark.createDataFrame([(f"c{v}", int(p) * 7) for v, p in zip(*np.nonzero(saw))], "uid string, product_id bigint")
    lists = coview.block_lists(pairs, coview.numbered_products(pairs), 400)
    sent = lists.agg(F.count(F.lit(1)), F.max(F.size("seen"))).first()
    assert sent[0] <= 12 * coview.BLOCKS * 4 and sent[1] <= 400
    co = saw.astype(int).T @ saw
    np.fill_diagonal(co, 0)
    expected = {(a * 7, place, b * 7, co[a, b]) for a in range(1500)
                for place, b in enumerate(np.argsort(-co[a], kind="stable")[:10], 1) if co[a, b]}
    assert {tuple(r) for r in coview.top_coviews(pairs, max_light=400).collect()} == expected


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101)], "a bigint, b bigint")
    got = {r.node: r.component for r in coview.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_dense_ids_are_a_permutation(spark):
    df = spark.createDataFrame([(f"u{i % 500}",) for i in range(2000)], "uid string")
    ids = [r.user_idx for r in recommend.dense_ids(df, "uid", "user_idx", buckets=7).collect()]
    assert sorted(ids) == list(range(500))


def test_recommendations_are_complete_and_as_good_as_popularity(spark, data_root):
    """Hold out one product per visitor (chosen by hash); the model finds
    about as many of them as the ten most popular unseen products do."""
    from pyspark.sql import Window, functions as F
    tables = str(data_root / "sf0.01")
    feedback = recommend.view_feedback(read_table(spark, tables, "page_requests"),
                                       read_table(spark, tables, "products"))
    ranked = feedback.withColumn("_r", F.row_number().over(
        Window.partitionBy("uid").orderBy(F.xxhash64("uid", "product_id"))))
    multi = ranked.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).where("n >= 3")
    held = ranked.join(multi, "uid").where("_r = 1").select("uid", "product_id")
    train = feedback.join(held, ["uid", "product_id"], "left_anti")
    products = read_table(spark, tables, "products")
    items = recommend.popular_products(train, products).checkpoint()
    model, users = recommend.fit_recommender(train, items)
    recs = recommend.recommend(model, users, items, train, k=10).checkpoint()
    hits = recs.join(held, ["uid", "product_id"], "left_semi").count()
    rank = F.row_number().over(Window.partitionBy("uid").orderBy("item"))
    popular = (train.select("uid").distinct().crossJoin(items)
               .join(train, ["uid", "product_id"], "left_anti").withColumn("_r", rank).where("_r <= 10"))
    plain = popular.join(held, ["uid", "product_id"], "left_semi").count()
    assert hits >= 0.95 * plain
    # Everyone gets ten products, or all that are left.
    n_products = products.count()
    short = (train.groupBy("uid").agg(F.count(F.lit(1)).alias("seen"))
             .join(recs.groupBy("uid").count(), "uid", "left")
             .where(F.coalesce("count", F.lit(0)) != F.least(F.lit(10), F.lit(n_products) - F.col("seen"))))
    assert short.count() == 0


def test_rarely_viewed_products_reach_those_who_like_their_kind(spark, tmp_path):
    from pulsegrid.plans.coview import also_viewed_recommendations
    # Visits made up for the test: most visitors see products 0 to 29, a few see only 100 to 115.
    seen = [(f"many{v}", (v + k) % 30) for v in range(60) for k in range(8)]
    seen += [(f"few{v}", 100 + (v + k) % 16) for v in range(16) for k in range(6)]
    spark.createDataFrame([(n, uid, str(product)) for n, (uid, product) in enumerate(seen)],
                          "request_id bigint, uid string, product_id string").write.parquet(f"{tmp_path}/page_requests.parquet")
    spark.createDataFrame([(k,) for k in [*range(30), *range(100, 116)]],
                          "product_id bigint").write.parquet(f"{tmp_path}/products.parquet")
    found = also_viewed_recommendations(spark, str(tmp_path)).where("uid like 'few%'").collect()
    assert len(found) == 160
    assert all(r.product_id >= 100 and (r.uid, r.product_id) not in seen for r in found)


def test_the_best_candidates_are_found_without_a_row_for_each(spark):
    """Made-up visitors with two tastes, one crawler and one with a taste of their own, against scores of all pairs."""
    from pyspark.sql import functions as F
    saw = {f"v{v}": {(v % 2) * 40 + (v * 7 + k * k) % 40 for k in range(9)} for v in range(60)}
    saw |= {"crawler": set(range(0, 80, 2)), "alone": {90}}
    feedback = spark.createDataFrame([(uid, p, 1 + p % 3) for uid, seen in saw.items() for p in sorted(seen)],
                                     "uid string, product_id bigint, views bigint")
    items = recommend.popular_products(feedback, spark.range(100).withColumnRenamed("id", "product_id")).checkpoint()
    also = coview.top_coviews(feedback.select("uid", "product_id"), 20).checkpoint()
    model, users = recommend.fit_recommender(feedback, items)
    seen = recommend.numbered_feedback(feedback, users, items)
    lists = recommend.candidate_lists(seen.select("user_idx", "item"), items, 10, 12, also)
    assert lists.groupBy("user_idx").count().agg(F.max("count")).first()[0] <= 2
    score = {(r.uid, r.product_id): 0.0 if np.isnan(r.prediction) else r.prediction
             for r in model.transform(users.crossJoin(items)).collect()}
    number = {r.product_id: r.item for r in items.collect()}
    related = {}
    for r in also.collect():
        related.setdefault(r.product_id, set()).add(r.also_viewed_id)
    for listed in (also, None):
        got = {}
        for r in recommend.recommend(model, users, items, feedback, also=listed).orderBy("uid", "place").collect():
            got.setdefault(r.uid, []).append((r.product_id, r.score))
        assert got.keys() == saw.keys()
        for uid, seen in saw.items():
            popular = sorted(number.keys() - seen, key=number.get)[:12]
            first = set().union(*(related.get(p, ()) for p in seen)) - seen if listed else set(popular)
            ranked = sorted(first | set(popular), key=lambda p: (p not in first, -score[uid, p], number[p]))[:10]
            assert len({p for p, _ in got[uid]}) == 10
            assert [p in first for p, _ in got[uid]] == [p in first for p in ranked]
            assert [x for _, x in got[uid]] == pytest.approx([score[uid, p] for p in ranked], abs=1e-5)
            assert all(x == pytest.approx(score[uid, p], abs=1e-5) and p not in seen for p, x in got[uid])


def test_tastes_predict_the_next_product(spark, data_root):
    """Hold out the last new product of each app visitor; recommendations by
    taste find far more of them than popular products do."""
    from pyspark.sql import Window, functions as F
    from pulsegrid.plans.coview import recommend_by_taste
    tables = str(data_root / "sf0.1")
    products = read_table(spark, tables, "products")
    views = read_table(spark, tables, "app_views")
    feedback = recommend.app_feedback(views, products)
    newest = Window.partitionBy("uid").orderBy(F.col("first").desc())
    held = (views.join(feedback, ["uid", "product_id"], "left_semi").groupBy("uid", "product_id")
            .agg(F.min("view_id").alias("first")).withColumn("_r", F.row_number().over(newest))
            .where("_r = 1").select("uid", "product_id").checkpoint())
    train = feedback.join(held, ["uid", "product_id"], "left_anti").checkpoint()
    recs = recommend_by_taste(train, products).checkpoint()
    popular = recommend.popular_unseen(train, recommend.popular_products(train, products), 10)
    hits, plain = (x.join(held, ["uid", "product_id"], "left_semi").count() for x in (recs, popular))
    assert hits >= 2.5 * plain, (hits, plain)
    assert recs.join(train, ["uid", "product_id"], "left_semi").count() == 0
    assert recs.groupBy("uid").count().where("count != 10").count() == 0


def test_without_views_nothing_is_recommended(spark, tiny, tmp_path):
    from pulsegrid.plans import coview
    for name in ("page_requests", "app_views", "products"):
        read_table(spark, tiny, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert coview.also_viewed_recommendations(spark, str(tmp_path)).count() == 0
    assert coview.app_view_recommendations(spark, str(tmp_path)).count() == 0
