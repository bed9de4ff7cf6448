"""The product catalog: documents, index sets and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from pulsegrid.operators.ordinals import positions_in_order

# The stored document: null fields are omitted when written.
DOCUMENT_SCHEMA = StructType([
    StructField("title", StringType()),
    StructField("category", StringType()),
    StructField("price", DecimalType(12, 2)),
    StructField("brand", StringType()),
    StructField("id", LongType()),
])


def catalog_documents(products: DataFrame) -> DataFrame:
    """One JSON document per product, keyed by `id` (= product_id)."""
    doc = F.to_json(F.struct("title", "category", "price", "brand",
                             F.col("product_id").alias("id")))
    return products.select(F.col("product_id").alias("id"), doc.alias("value"))


def documents_to_products(docs: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse stored documents back to catalog rows."""
    parsed = docs.select(F.from_json(value_col, DOCUMENT_SCHEMA).alias("d")).select("d.*")
    return parsed.select(F.col("id").alias("product_id"), "title", "category", "price", "brand")


def category_index(products: DataFrame) -> DataFrame:
    """Ascending, distinct product ids of each non-null category."""
    return (products.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.sort_array(F.collect_set("product_id")).alias("product_ids"))
            .withColumn("n_products", F.size("product_ids").cast("bigint")))


def catalog_members(products: DataFrame, col: str = "category") -> DataFrame:
    """Distinct non-null values of one catalog column, as stored."""
    return products.select(col).where(F.col(col).isNotNull()).distinct()


def number_products(items: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Give products ids 0..n-1 in `order_by` order, nulls first (for catalogs without ids)."""
    return positions_in_order(items, order_by, "product_id")
