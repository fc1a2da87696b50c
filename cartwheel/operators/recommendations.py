"""Products that customers have not bought yet, from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.baskets import basket_product_ids, parse_basket
from cartwheel.operators.baskets import BASKET_COLUMN
from cartwheel.operators.itemsets import basket_items, item_counts, pair_counts
from cartwheel.session import materialize

#: Similarities are kept to this many decimals and added up exactly.
DIGITS = "decimal(20,9)"


def product_neighbours(transactions: DataFrame, most: int = 20) -> DataFrame:
    """(product_id, neighbour, similarity): the ``most`` products bought most alike.

    Similarity is the number of baskets holding both, divided by the geometric
    mean of the baskets holding each, to nine decimals; ties go to the smaller id.
    """
    baskets = materialize(basket_items(transactions))
    pairs, counts = pair_counts(baskets, 1), materialize(item_counts(baskets))
    of_a, of_b = (counts.select(F.col("item").alias(f"product_{n}"), F.col("baskets").alias(f"n_{n}")) for n in "ab")
    alike = F.round(F.col("baskets") / F.sqrt(F.col("n_a") * F.col("n_b")), 9).cast(DIGITS)
    rated = pairs.join(of_a, "product_a").join(of_b, "product_b").select("product_a", "product_b", alike.alias("similarity"))
    ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("neighbour"), "similarity")
            for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    both = rated.select(F.inline(F.array(*ways)))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "neighbour")
    return both.filter("similarity > 0").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most).drop("place")


def purchase_history(transactions: DataFrame) -> DataFrame:
    """(customer_id, product_id): every product that each customer has ordered."""
    items = F.explode(basket_product_ids(parse_basket(BASKET_COLUMN))).alias("product_id")
    return transactions.filter("customer_id is not null").select("customer_id", items).distinct()


def product_recommendations(transactions: DataFrame, most: int = 10, neighbours: int = 20) -> DataFrame:
    """(customer_id, rank, product_id, score): up to ``most`` products for each customer.

    A product scores the sum of its similarities to the customer's products that
    have it among their ``neighbours``. Products already bought never appear;
    ties go to the smaller id.
    """
    near, history = materialize(product_neighbours(transactions, neighbours)), materialize(purchase_history(transactions))
    scores = (history.join(near, "product_id").groupBy("customer_id", F.col("neighbour").alias("product_id"))
              .agg(F.sum("similarity").alias("score")).join(history, ["customer_id", "product_id"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select(
        "customer_id", "rank", "product_id", F.col("score").cast("double").alias("score"))
