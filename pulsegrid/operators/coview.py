"""Co-views: products viewed by the same known visitors.

co(a, b) is the number of distinct cookie visitors who requested both
products.  Emitting a row for every pair of a visitor's products is
quadratic in the busiest visitors: a crawler that requests half of the
catalog would emit a quarter of all product pairs alone.  So no pair
becomes a row.  Products are numbered and dealt into blocks; each block
receives, for every visitor who saw any of its products, the numbers of
all products which that visitor saw, and counts them per product in an
array.  What a visitor adds to the shuffle is the length of that list for
each block, not for each product, and only the products that a caller
asks for leave the task.

All counts are exact, however many products a visitor saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.keys import catalog_key
from pulsegrid.operators.ordinals import positions_in_order

# The list of a visitor with more distinct products than this travels in pieces of at most this length.
MAX_LIGHT_PRODUCTS = 10_000
# Blocks that the products are dealt into, each counted by one task.
BLOCKS = 128
# Lists that are counted at once.
LISTS = 4096


def viewer_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (uid, product_id) of cookie visitors and catalog products."""
    keyed = (requests.where(F.col("uid").isNotNull())
             .select("uid", catalog_key(F.col("product_id")).alias("product_id"))
             .where(F.col("product_id").isNotNull()))
    return keyed.join(products.select("product_id"), "product_id", "left_semi").distinct()


def numbered_products(pairs: DataFrame) -> DataFrame:
    """(product_id, item): the viewed products numbered from 0 in ascending order."""
    placed = positions_in_order(pairs.select("product_id").distinct(), ["product_id"], "_pos")
    return placed.select("product_id", F.col("_pos").cast("int").alias("item"))


def block_lists(pairs: DataFrame, items: DataFrame, max_light: int) -> DataFrame:
    """(block, mine, seen): for each visitor and block, the visitor's products
    in the block, and all of the visitor's products.

    The second list comes in several rows if it is longer than `max_light`.
    """
    sized = (pairs.join(items, "product_id").select("uid", "item")
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("uid"))).where(F.col("_n") > 1))
    piece = F.when(F.col("_n") > max_light, F.floor(F.col("item") / max_light)).otherwise(0)
    seen = sized.groupBy("uid", piece.alias("_piece")).agg(F.collect_list("item").alias("seen"))
    mine = sized.groupBy("uid", (F.col("item") % BLOCKS).alias("block")).agg(F.collect_list("item").alias("mine"))
    return mine.join(seen, "uid").select("block", "mine", "seen")


def co_visitors(lists: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each product of a block with its number of co-visitors by product number."""
    mine, seen = (lists[name].combine_chunks() for name in ("mine", "seen"))
    values = seen.flatten().to_numpy()
    ends = np.cumsum(pc.list_value_length(seen).to_numpy(), dtype=np.int64)
    starts = np.append(0, ends[:-1])
    size = int(values.max()) + 1
    products = mine.flatten().to_numpy()
    order = np.argsort(products, kind="stable")
    rows = np.repeat(np.arange(len(mine)), pc.list_value_length(mine).to_numpy())[order]
    found, first = np.unique(products[order], return_index=True)
    for product, viewers in zip(found.tolist(), np.split(rows, first[1:])):
        co = np.zeros(size, np.int64)
        for k in range(0, len(viewers), LISTS):
            part = viewers[k:k + LISTS]
            parts = [values[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist())]
            co += np.bincount(np.concatenate(parts), minlength=size)
        co[product] = 0
        yield product, co


def most_shared(co: np.ndarray, k: int) -> np.ndarray:
    """The k products with most co-visitors, ties by number; none without any."""
    with_count = np.bincount(co)
    with_count[0] = 0
    at_least = np.cumsum(with_count[::-1])
    bar = max(1, len(with_count) - 1 - int(np.searchsorted(at_least, k)))
    places = np.flatnonzero(co >= bar)
    return places[np.argsort(-co[places], kind="stable")][:k]


def also_viewed(requests: DataFrame, products: DataFrame, k: int = 10,
                max_light: int = MAX_LIGHT_PRODUCTS) -> DataFrame:
    """For each product, the k products with most co-visitors (ties by id)."""
    return top_coviews(viewer_products(requests, products), k, max_light)


def top_coviews(pairs: DataFrame, k: int = 10, max_light: int = MAX_LIGHT_PRODUCTS) -> DataFrame:
    """The k products with most co-visitors of each product, from distinct
    (uid, product_id) pairs."""
    def best(lists: pa.Table) -> pa.Table:
        rows = [(np.full(len(top), a), np.arange(1, len(top) + 1), top, co[top])
                for a, co in co_visitors(lists) for top in (most_shared(co, k),)]
        return pa.table([np.concatenate(c) for c in zip(*rows)], ["a", "place", "b", "co_visitors"]).cast(
            pa.schema([("a", pa.int32()), ("place", pa.int32()), ("b", pa.int32()), ("co_visitors", pa.int64())]))

    items = numbered_products(pairs)
    listed = block_lists(pairs, items, max_light).groupBy("block").applyInArrow(
        best, "a int, place int, b int, co_visitors bigint")
    return (listed.join(items.select("product_id", F.col("item").alias("a")), "a")
            .join(items.select(F.col("product_id").alias("also_viewed_id"), F.col("item").alias("b")), "b")
            .select("product_id", "place", "also_viewed_id", "co_visitors"))


def coview_links(requests: DataFrame, products: DataFrame, min_visitors: int = 5,
                 max_light: int = MAX_LIGHT_PRODUCTS) -> DataFrame:
    """Edges (a, b) whose components equal those of the co-view graph.

    Busy visitors link most products with most others.  Each block
    therefore joins the products that its own links connect, and returns
    one edge from each of them to the smallest one.
    """
    def joined(lists: pa.Table) -> pa.Table:
        lowest = np.arange(pc.max(lists["seen"].combine_chunks().flatten()).as_py() + 1)
        for a, co in co_visitors(lists):
            linked = np.flatnonzero(co >= min_visitors)
            groups = np.unique(lowest[np.append(linked, a)])
            if len(groups) > 1:
                merged = np.zeros(len(lowest), bool)
                merged[groups] = True
                lowest[merged[lowest]] = groups[0]
        moved = np.flatnonzero(lowest != np.arange(len(lowest)))
        return pa.table({"_a": moved.astype(np.int32), "_b": lowest[moved].astype(np.int32)})

    pairs = viewer_products(requests, products)
    items = numbered_products(pairs)
    edges = block_lists(pairs, items, max_light).groupBy("block").applyInArrow(joined, "_a int, _b int").distinct()
    return (edges.join(items.select(F.col("product_id").alias("a"), F.col("item").alias("_a")), "_a")
            .join(items.select(F.col("product_id").alias("b"), F.col("item").alias("_b")), "_b").select("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Min-label propagation with pointer jumping; each round is a pair of
    joins, and the labels are checkpointed to the shared folder so the
    lineage stays short.  Rounds repeat until no label changes (about
    log of the graph's diameter with jumping).
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint()
    while True:
        neighbour = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("_l")), "b")
                     .groupBy("a").agg(F.min("_l").alias("_m")))
        stepped = (labels.join(neighbour, labels["node"] == neighbour["a"], "left")
                   .select("node", F.least("label", F.coalesce("_m", "label")).alias("label")))
        jumped = (stepped.join(stepped.select(F.col("node").alias("label"), F.col("label").alias("_j")),
                               "label", "left")
                  .select("node", F.least("label", F.coalesce("_j", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def coview_components(requests: DataFrame, products: DataFrame, min_visitors: int = 5,
                      max_light: int = MAX_LIGHT_PRODUCTS) -> DataFrame:
    """Component id (smallest member) of every product with a co-view link."""
    comps = connected_components(coview_links(requests, products, min_visitors, max_light))
    return comps.select(F.col("node").alias("product_id"), F.col("component").alias("component_id"))
