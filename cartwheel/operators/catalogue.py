"""Catalogue dimensions and their quality checks.

Baskets name products by integer id while the catalogue keeps ids as text
('00123', ' 123 ', 'SKU-123'). ``product_keys`` reads the text leniently: trimmed,
optional sign, digits, fraction dropped; anything else matches no basket line.
Category ids compare as exact text, so '07' is not '7'. Neither dimension is
deduplicated: a repeated key multiplies the lines that join to it, which is
what the duplicate checks below report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lenient import lenient_int, lenient_long


def product_keys(product: DataFrame, id_col: str = "id") -> DataFrame:
    """(product_id int, category_id) per product row; unreadable ids give null."""
    return product.select(lenient_int(id_col).alias("product_id"), "category_id")


def product_dimension(product: DataFrame, category: DataFrame) -> DataFrame:
    """(product_id, category_id, cat_level1, cat_level2): product rows joined left to categories.

    One row per product row and matching category row; products whose category
    is missing keep null labels. Rows with unreadable ids are dropped, since
    they can match no basket line.
    """
    keys = product_keys(product).filter(F.col("product_id").isNotNull())
    labels = category.select("category_id", "cat_level1", "cat_level2")
    return keys.join(labels, "category_id", "left").select(
        "product_id", "category_id", "cat_level1", "cat_level2"
    )


def products_without_category(product: DataFrame, category: DataFrame) -> DataFrame:
    """Product rows whose category_id is null or names no category (exact text)."""
    known = category.select("category_id").filter(F.col("category_id").isNotNull()).distinct()
    p = product.select("id", "category_id")
    return p.join(known, "category_id", "left_anti").select("id", "category_id")


def duplicate_product_ids(product: DataFrame) -> DataFrame:
    """Integer ids held by two or more product rows, with rows and distinct categories."""
    keyed = product.select(lenient_long("id").alias("product_id"), "category_id").filter(
        F.col("product_id").isNotNull()
    )
    return (
        keyed.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("category_id").alias("categories"),
        )
        .filter(F.col("rows") >= 2)
    )


def category_label_collisions(category: DataFrame) -> DataFrame:
    """Label pairs shared by several ids ('shared_labels') and ids on several rows ('repeated_id').

    Labels and ids compare as exact text; two null labels are equal.
    """
    shared = (
        category.groupBy("cat_level1", "cat_level2")
        .agg(F.array_sort(F.collect_set("category_id")).alias("ids"))
        .withColumn("n", F.size("ids").cast("bigint"))
        .filter(F.col("n") >= 2)
        .select(
            F.lit("shared_labels").alias("kind"),
            "cat_level1",
            "cat_level2",
            F.lit(None).cast("string").alias("category_id"),
            "ids",
            "n",
        )
    )
    repeated = (
        category.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select(
            F.lit("repeated_id").alias("kind"),
            F.lit(None).cast("string").alias("cat_level1"),
            F.lit(None).cast("string").alias("cat_level2"),
            "category_id",
            F.array("category_id").alias("ids"),
            "n",
        )
    )
    return shared.unionByName(repeated)
