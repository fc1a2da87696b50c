"""Sales seen with what stands beside them: unit costs, returned goods and where shoppers live.

Lines are summed per product, and bookings per customer, before any join, so a
bestseller or a reseller with very many orders reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.baskets import distinct_copies
from cartwheel.operators.catalogue import product_dimension
from cartwheel.operators.revenue import LABELS, booking_lines, customer_revenue


def finite(value: Column) -> Column:
    """Whether a number is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def basket_margin(product: DataFrame, category: DataFrame, transactions: DataFrame, product_cost: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category label pair over distinct bookings.

    Only lines with a finite revenue and unit cost count towards these three;
    the revenue of all others is ``uncosted_revenue``. ``product_cost`` holds
    each product once. Categories are joined as in the category ranking.
    """
    usable = finite(F.col("revenue"))
    sold = booking_lines(transactions).groupBy("product_id").agg(
        F.sum(F.when(usable, F.col("revenue"))).alias("known"),
        F.sum(F.when(usable, F.col("quantity"))).alias("units"),
        F.sum(F.when(~usable, F.col("revenue"))).alias("other"),
    )
    costs = product_cost.filter(finite(F.col("unit_cost"))).select("product_id", "unit_cost")
    costed = F.col("unit_cost").isNotNull()
    totals = (
        sold.join(costs, "product_id", "left")
        .join(product_dimension(product, category), "product_id", "left")
        .groupBy(*LABELS)
        .agg(*(F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in {
            "revenue": F.when(costed, F.col("known")),
            "cost": F.col("units") * F.col("unit_cost"),
            "uncosted_known": F.when(~costed, F.col("known")),
            "uncosted_other": F.col("other"),
        }.items()))
    )
    return totals.select(*LABELS, "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"),
                         (F.col("uncosted_known") + F.col("uncosted_other")).alias("uncosted_revenue"))


def product_return_rate(transactions: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold and sent back per product, and their ratio.

    A return counts towards ``units_returned`` if its booking holds the product,
    otherwise towards ``unmatched_units``. The ratio is null without units sold.
    """
    per_booking = (
        booking_lines(transactions)
        .select("booking_id", F.col("product_id").cast("bigint"), "quantity")
        .filter(F.col("product_id").isNotNull())
        .groupBy("booking_id", "product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    sent_back = distinct_copies(returns.select("return_id", "booking_id", "product_id", "quantity"))
    sent_back = sent_back.filter(F.col("product_id").isNotNull()).groupBy("booking_id", "product_id").agg(
        F.sum("quantity").alias("returned"))
    joined = per_booking.withColumn("held", F.lit(True)).join(sent_back, ["booking_id", "product_id"], "full")
    totals = joined.groupBy("product_id").agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in {
        "units_sold": F.col("sold"),
        "units_returned": F.when(F.col("held"), F.col("returned")),
        "unmatched_units": F.when(F.col("held").isNull(), F.col("returned")),
    }.items()))
    return totals.withColumn("return_rate", F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold")))


def sales_by_location(transactions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Shoppers, buyers, orders and revenue per home location.

    Bookings without a known customer fall under the null location, together
    with shoppers who have none.
    """
    homes = distinct_copies(shoppers.select("customer_id", "home_location")).withColumn("shopper", F.lit(1))
    joined = homes.join(customer_revenue(transactions).select("customer_id", "orders", "revenue"), "customer_id", "full")
    return joined.groupBy("home_location").agg(
        F.count("shopper").alias("shoppers"),
        F.count(F.when(F.col("orders") > 0, F.col("shopper"))).alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
