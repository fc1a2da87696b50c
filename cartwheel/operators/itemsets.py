"""Market-basket analysis: product pairs, frequent itemsets (up to three items), rules.

A basket is a distinct booking; its items are the distinct non-null product
ids of its lines, taken inside the basket with higher-order functions (no
explode before the dedup). Counting follows Apriori, level by level:

1. single items are counted with a map-side partial aggregate;
2. each basket keeps only frequent items, and its pairs are generated in the
   JVM from that sorted array, then counted;
3. triples are formed inside each basket from two of its frequent pairs that
   share their first item, kept when the closing pair is frequent too, and
   counted.

Every support count is exact; pruning only skips candidates that cannot reach
the threshold, because an itemset is never more frequent than its subsets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.baskets import basket_product_ids, parse_basket
from cartwheel.operators.baskets import BASKET_COLUMN, distinct_rows
from cartwheel.session import materialize


def basket_items(transactions: DataFrame) -> DataFrame:
    """(booking_id, items): distinct bookings with at least one item; items sorted, distinct."""
    per_row = transactions.select(
        "booking_id", basket_product_ids(parse_basket(BASKET_COLUMN)).alias("items")
    )
    return distinct_rows(per_row, "booking_id").filter(F.size("items") > 0)


def _pairs_of(items: Column) -> Column:
    """All (a, b) with a before b in a sorted array, as an array of structs."""
    n = F.size(items)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda j: F.struct(items[i].alias("a"), items[j].alias("b")),
            ),
        )
    )
    return F.when(n >= 2, pairs).otherwise(
        F.array().cast("array<struct<a:int,b:int>>")
    )


def _keep_items(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Baskets reduced to their frequent items (sorted); baskets left with one item drop.

    ``frequent`` is a computed table, not an aggregate, so that Spark may split
    a bestseller's rows over several tasks of the join.
    """
    kept = (
        baskets.select("booking_id", F.explode("items").alias("item"))
        .join(frequent.select("item"), "item", "left_semi")
        .groupBy("booking_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    return kept.filter(F.size("items") >= 2)


def item_counts(baskets: DataFrame) -> DataFrame:
    """(item, baskets): number of baskets holding each item."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets")
    )


def pair_counts(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """(product_a, product_b, baskets) for pairs held by at least ``min_baskets`` baskets."""
    frequent = materialize(item_counts(baskets).filter(F.col("baskets") >= min_baskets))
    kept = _keep_items(baskets, frequent)
    pairs = kept.select(F.inline(_pairs_of(F.col("items"))))
    return (
        pairs.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "baskets")
    )


def product_pair_counts(transactions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Pairs of products bought together in at least ``min_baskets`` distinct bookings."""
    return pair_counts(basket_items(transactions), min_baskets)


def support_threshold(n_baskets: int, min_support: float) -> int:
    """Minimum support count: max(2, ceil(min_support * N))."""
    return max(2, math.ceil(min_support * n_baskets))


def frequent_itemsets_of(baskets: DataFrame, threshold: int) -> DataFrame:
    """(items array<int>, size int, baskets bigint) for itemsets of 1-3 items at ``threshold``."""
    singles = materialize(item_counts(baskets).filter(F.col("baskets") >= threshold))
    kept = _keep_items(baskets, singles)
    basket_pairs = kept.select("booking_id", F.inline(_pairs_of(F.col("items"))))
    pairs = (
        basket_pairs.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= threshold)
    )
    frequent_in_basket = basket_pairs.join(pairs.select("a", "b"), ["a", "b"], "left_semi")
    x = frequent_in_basket.select("booking_id", "a", F.col("b").alias("b"))
    y = frequent_in_basket.select("booking_id", "a", F.col("b").alias("c"))
    candidates = x.join(y, ["booking_id", "a"]).filter(F.col("b") < F.col("c"))
    closing = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triples = (
        candidates.join(closing, ["b", "c"], "left_semi")
        .groupBy("a", "b", "c")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= threshold)
    )
    return (
        singles.select(F.array("item").alias("items"), "baskets")
        .unionByName(pairs.select(F.array("a", "b").alias("items"), "baskets"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "baskets"))
        .select("items", F.size("items").cast("int").alias("size"), "baskets")
    )


def frequent_itemsets(transactions: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Itemsets of 1 to 3 products in at least max(2, ceil(min_support * N)) baskets."""
    baskets = materialize(basket_items(transactions))
    n = baskets.count()
    return frequent_itemsets_of(baskets, support_threshold(n, min_support))


def rules_of(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules A -> c from frequent itemsets S of size 2 or 3, A = S without c."""
    support = itemsets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("sup_a"))
    singles = itemsets.filter(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("baskets").alias("sup_c")
    )
    candidates = itemsets.filter(F.col("size") >= 2).select(
        "items", "baskets", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_except("items", F.array("consequent")))
    joined = candidates.join(support, "antecedent").join(singles, "consequent")
    confidence = F.col("baskets") / F.col("sup_a")
    lift = confidence / (F.col("sup_c") / F.lit(float(n_baskets)))
    return (
        joined.select("antecedent", "consequent", "baskets", confidence.alias("confidence"),
                      lift.alias("lift"))
        .filter(F.col("confidence") >= min_confidence)
    )


def association_rules(transactions: DataFrame, min_support: float = 0.001,
                      min_confidence: float = 0.1) -> DataFrame:
    """Rules 'baskets with A also hold c' with support count, confidence and lift."""
    baskets = materialize(basket_items(transactions))
    n = baskets.count()
    itemsets = materialize(frequent_itemsets_of(baskets, support_threshold(n, min_support)))
    return rules_of(itemsets, n, min_confidence)
