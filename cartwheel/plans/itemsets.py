"""Market-basket jobs over distinct bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import itemsets
from cartwheel.sources.tables import read_fact


def product_pair_counts(spark: SparkSession, folder: str, min_baskets: int = 3) -> DataFrame:
    """Product pairs bought together in at least three baskets."""
    return itemsets.product_pair_counts(read_fact(spark, folder, "transactions"), min_baskets)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.001) -> DataFrame:
    """Itemsets of up to three products with support of at least 0.1% of baskets."""
    return itemsets.frequent_itemsets(read_fact(spark, folder, "transactions"), min_support)


def association_rules(spark: SparkSession, folder: str, min_support: float = 0.001,
                      min_confidence: float = 0.1) -> DataFrame:
    """Association rules with confidence of at least 0.1."""
    return itemsets.association_rules(read_fact(spark, folder, "transactions"), min_support,
                                      min_confidence)
