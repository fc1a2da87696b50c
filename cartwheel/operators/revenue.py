"""Revenue reports over order lines, products and categories.

Plans are shaped for very large, skewed line tables (a few bestselling products
hold a large share of lines):

* Lines are first aggregated per ``product_id``. The partial aggregate runs
  map-side, so a hot product costs one row per task before the shuffle, and the
  join to the catalogue then sees one row per product id instead of one per line.
* Joins are written as plain equi-joins; adaptive execution broadcasts a side
  measured under the broadcast threshold and keeps sort-merge otherwise.
* Per-booking figures (units, revenue) are folded inside each basket with
  higher-order functions, so reports per day, customer or payment method need
  no explode; the booking dedup then shuffles only a few small columns.

Reports marked "over distinct bookings" drop repeated exports of a booking
first (rows with equal ``booking_id`` are whole copies). ``top_categories`` and
its family count every transactions row as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.baskets import (
    basket_has_null_revenue,
    basket_items,
    basket_revenue,
    basket_units,
    parse_basket,
)
from cartwheel.functions.lenient import lenient_decimal, lenient_int
from cartwheel.functions.text import lower_trim, upper_trim
from cartwheel.functions.times import parse_instant, utc_date
from cartwheel.operators.baskets import (
    BASKET_COLUMN,
    distinct_copies,
    distinct_rows,
    transaction_lines,
)
from cartwheel.operators.catalogue import product_dimension, product_keys
from cartwheel.operators.ordering import with_positions, with_running_sum
from cartwheel.session import ensure_checkpoint_dir

LABELS = ("cat_level1", "cat_level2")


def ranking_order(value: str = "total_revenue") -> list[Column]:
    """Revenue descending with nulls last, then both labels ascending, nulls last."""
    return [
        F.col(value).desc_nulls_last(),
        F.col("cat_level1").asc_nulls_last(),
        F.col("cat_level2").asc_nulls_last(),
    ]


def revenue_per_product(lines: DataFrame, money_scale: int | None = None) -> DataFrame:
    """(product_id, revenue): sum of non-null line revenues per basket product id.

    With ``money_scale`` each line revenue is rounded to that many decimals and
    summed as a decimal, so totals do not depend on summation order.
    """
    revenue = F.col("revenue")
    if money_scale is not None:
        revenue = revenue.cast(f"decimal(38,{money_scale})")
    return lines.groupBy("product_id").agg(F.sum(revenue).alias("revenue"))


def category_revenue(product: DataFrame, category: DataFrame, transactions: DataFrame,
                     money_scale: int | None = None) -> DataFrame:
    """(cat_level1, cat_level2, total_revenue) over every transactions row as given.

    Lines join every product row whose id reads as their product_id, then every
    category row with that category_id (exact text); unmatched lines form the
    (null, null) group. Sums skip null revenues and are null when all are null.
    ``money_scale`` sums in decimal (see ``revenue_per_product``); the total is
    returned as a double either way.
    """
    lines = transaction_lines(transactions.select(BASKET_COLUMN))
    per_product = revenue_per_product(lines, money_scale)
    joined = per_product.join(product_dimension(product, category), "product_id", "left")
    return joined.groupBy(*LABELS).agg(F.sum("revenue").cast("double").alias("total_revenue"))


def top_categories(product: DataFrame | None, category: DataFrame | None,
                   transactions: DataFrame | None, top_n: int = 10,
                   money_scale: int | None = None) -> DataFrame | None:
    """The first ``top_n`` category label pairs by revenue; None when an input is missing.

    Takes raw transactions and unnests each basket exactly once. The sort and
    limit plan as a single top-k step.
    """
    if product is None or category is None or transactions is None:
        return None
    totals = category_revenue(product, category, transactions, money_scale)
    return totals.orderBy(*ranking_order()).limit(top_n).select(*LABELS, "total_revenue")


def category_revenue_ranked(product: DataFrame, category: DataFrame,
                            transactions: DataFrame) -> DataFrame:
    """Every label pair with its revenue and 1-based rank in the ranking order."""
    totals = category_revenue(product, category, transactions)
    ranked = with_positions(totals, ranking_order(), name="position")
    return ranked.select(
        (F.col("position") + 1).cast("int").alias("rank"), *LABELS, "total_revenue"
    )


def category_revenue_rollup(product: DataFrame, category: DataFrame,
                            transactions: DataFrame) -> DataFrame:
    """Revenue per label pair (level 0), per cat_level1 (level 1) and in total (level 2)."""
    lines = transaction_lines(transactions.select(BASKET_COLUMN))
    joined = revenue_per_product(lines).join(
        product_dimension(product, category), "product_id", "left"
    )
    rolled = joined.rollup(*LABELS).agg(
        F.sum("revenue").alias("total_revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("grouping_level"), *LABELS, "total_revenue")


def booking_lines(transactions: DataFrame, columns=("booking_id",)) -> DataFrame:
    """Lines of distinct bookings, carrying ``columns`` of the transaction.

    Repeated exports are whole-row copies, so dropping copies of the few
    selected columns (a hash aggregate, no sort) leaves one basket per booking.
    """
    keep = list(dict.fromkeys(["booking_id", *columns, BASKET_COLUMN]))
    return transaction_lines(distinct_copies(transactions.select(*keep)))


def booking_totals(transactions: DataFrame, columns=()) -> DataFrame:
    """One row per distinct booking with units, revenue, items and null_revenue.

    Totals are folded inside each basket, so the dedup shuffles only the
    booking id, the requested columns and a few numbers, and it plans as a
    hash aggregate over those narrow rows.
    """
    parsed = parse_basket(BASKET_COLUMN)
    keep = [c for c in columns if c != "booking_id"]
    per_row = transactions.withColumn("_b", parsed).select(
        "booking_id",
        *keep,
        basket_units(F.col("_b")).alias("units"),
        basket_revenue(F.col("_b")).alias("revenue"),
        basket_items(F.col("_b")).alias("items"),
        F.coalesce(basket_has_null_revenue(F.col("_b")), F.lit(False)).alias("null_revenue"),
        F.col("_b").isNotNull().alias("parsed"),
    )
    return distinct_copies(per_row)


def category_customer_counts(product: DataFrame, category: DataFrame,
                             transactions: DataFrame) -> DataFrame:
    """Distinct non-null customers per label pair, over distinct bookings.

    (product_id, customer_id) pairs are made distinct first, map-side, so hot
    products shrink before the join to the catalogue.
    """
    lines = booking_lines(transactions, ("customer_id",))
    pairs = lines.select("product_id", "customer_id").distinct()
    joined = pairs.join(product_dimension(product, category), "product_id", "left")
    return joined.groupBy(*LABELS).agg(F.count_distinct("customer_id").alias("customers"))


def approx_distinct_customers_by_category(product: DataFrame, category: DataFrame,
                                          transactions: DataFrame,
                                          lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers per label pair from mergeable HLL sketches.

    One sketch per product is built map-side, sketches are joined to the
    catalogue and unioned per label pair, so no step holds a group's customers.
    """
    lines = booking_lines(transactions, ("customer_id",))
    per_product = lines.groupBy("product_id").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    joined = per_product.join(product_dimension(product, category), "product_id", "left")
    return joined.groupBy(*LABELS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias(
            "customers_estimate"
        )
    )


def top_products_per_category(product: DataFrame, category: DataFrame,
                              transactions: DataFrame, top_k: int = 3) -> DataFrame:
    """The ``top_k`` products by revenue inside each label pair, over distinct bookings.

    The rank filter plans as a window group limit, so each task keeps only its
    local top rows per group before the shuffle.
    """
    lines = booking_lines(transactions).filter(F.col("product_id").isNotNull())
    joined = revenue_per_product(lines).join(
        product_dimension(product, category), "product_id", "left"
    )
    per_group = joined.groupBy(*LABELS, "product_id").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy(*LABELS).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        per_group.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top_k)
        .select(*LABELS, F.col("rank").cast("int"), "product_id", "revenue")
    )


def top_products_by_revenue(transactions: DataFrame, top_n: int = 20) -> DataFrame:
    """The first ``top_n`` basket product ids by revenue over distinct bookings."""
    lines = booking_lines(transactions).filter(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    return per_product.orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    ).limit(top_n)


def unmatched_product_lines(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """Per basket product id absent from the catalogue: lines and revenue (distinct bookings)."""
    lines = booking_lines(transactions)
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    known = product_keys(product).select("product_id").filter(F.col("product_id").isNotNull())
    return per_product.join(known.distinct(), "product_id", "left_anti").select(
        "product_id", "lines", "revenue"
    )


def price_stats_by_product(transactions: DataFrame) -> DataFrame:
    """Lines and min, max and plain mean selling price per product (distinct bookings)."""
    lines = booking_lines(transactions).filter(F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def price_deviation_lines(transactions: DataFrame, product: DataFrame,
                          max_deviation: float = 0.5) -> DataFrame:
    """Lines sold more than ``max_deviation`` (relative) away from the list price.

    Each matching product row gives its own pair; lines without a price and
    products without a readable, non-zero list price are skipped.
    """
    lines = booking_lines(transactions).filter(
        F.col("price").isNotNull() & F.col("product_id").isNotNull()
    )
    catalogue = product.select(
        lenient_int("id").alias("product_id"), lenient_decimal("list_price").alias("list_price")
    ).filter(
        F.col("product_id").isNotNull()
        & F.col("list_price").isNotNull()
        & (F.col("list_price") != 0)
    )
    joined = lines.select("booking_id", "product_id", "price").join(catalogue, "product_id")
    deviation = (F.col("price") - F.col("list_price")) / F.col("list_price")
    return (
        joined.withColumn("deviation", deviation)
        .filter(F.abs(F.col("deviation")) > max_deviation)
        .select("booking_id", "product_id", "price", "list_price", "deviation")
    )


def heavy_hitter_products(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Products whose units are at least ``share`` of all units sold (distinct bookings).

    Units per product come from one aggregation with a map-side partial step;
    the grand total is a single number taken from that small aggregate.
    """
    ensure_checkpoint_dir(transactions.sparkSession)
    lines = booking_lines(transactions).filter(F.col("product_id").isNotNull())
    per_product = (
        lines.groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_estimate"))
        .checkpoint(eager=True)
    )
    total = per_product.agg(F.sum("units_estimate")).first()[0] or 0
    return per_product.filter(F.col("units_estimate") >= F.lit(share * total))


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Orders, units and revenue per UTC day over distinct bookings with a readable time."""
    per_booking = booking_totals(
        transactions.withColumn("day", utc_date(parse_instant("created_at"))), ("day",)
    ).filter(F.col("day").isNotNull())
    return per_booking.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def cumulative_daily_revenue(transactions: DataFrame) -> DataFrame:
    """Daily revenue with the running total since the first day (distributed prefix sum)."""
    daily = daily_revenue(transactions).select("day", "revenue")
    return with_running_sum(daily, F.col("day"), "revenue", name="running_revenue").select(
        "day", "revenue", "running_revenue"
    )


def revenue_by_payment_method(transactions: DataFrame) -> DataFrame:
    """Orders and revenue per trimmed, lower-cased payment method and status."""
    per_booking = booking_totals(
        transactions.withColumn("payment_method", lower_trim("payment_method")).withColumn(
            "payment_status", lower_trim("payment_status")
        ),
        ("payment_method", "payment_status"),
    )
    return per_booking.groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def promo_code_usage(transactions: DataFrame) -> DataFrame:
    """Orders, discount and revenue per trimmed, upper-cased promotion code."""
    per_booking = booking_totals(
        transactions.withColumn("promo_code", upper_trim("promo_code")).withColumn(
            "discount", lenient_decimal("promo_amount")
        ),
        ("promo_code", "discount"),
    ).filter(F.col("promo_code").isNotNull() & (F.col("promo_code") != ""))
    return per_booking.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("discount"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def customer_revenue(transactions: DataFrame) -> DataFrame:
    """Orders, units, revenue and first/last order instant per customer_id (null included)."""
    per_booking = booking_totals(
        transactions.withColumn("ordered_at", parse_instant("created_at")),
        ("customer_id", "ordered_at"),
    )
    return per_booking.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.min("ordered_at").alias("first_order"),
        F.max("ordered_at").alias("last_order"),
    )


def basket_value_quantiles(transactions: DataFrame, quantiles=(0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of basket value per trimmed, lower-cased payment method.

    Baskets with no non-null line revenue are left out. ``percentile_approx``
    keeps a bounded summary per group, merged across tasks.
    """
    per_booking = booking_totals(
        transactions.withColumn("payment_method", lower_trim("payment_method")),
        ("payment_method",),
    ).filter(F.col("revenue").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = per_booking.groupBy("payment_method").agg(
        F.percentile_approx("revenue", qs, accuracy).alias("values")
    )
    return summary.select(
        "payment_method",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
    )


def transaction_total_mismatch(transactions: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Bookings whose recorded total disagrees with lines + shipping - promotion.

    reason is the first of: 'no_total', 'bad_basket' (no lines and not an
    empty array), 'incomplete_lines' (a line without revenue), 'differs'.
    """
    per_booking = booking_totals(
        transactions.withColumn("recorded", lenient_decimal("total_amount"))
        .withColumn("fee", F.coalesce(lenient_decimal("shipment_fee"), F.lit(0.0)))
        .withColumn("promo", F.coalesce(lenient_decimal("promo_amount"), F.lit(0.0))),
        ("recorded", "fee", "promo"),
    )
    computed = F.coalesce(F.col("revenue"), F.lit(0.0)) + F.col("fee") - F.col("promo")
    reason = (
        F.when(F.col("recorded").isNull(), F.lit("no_total"))
        .when(~F.col("parsed"), F.lit("bad_basket"))
        .when(F.col("null_revenue"), F.lit("incomplete_lines"))
        .when(F.abs(F.col("recorded") - F.col("computed")) > tolerance, F.lit("differs"))
    )
    return (
        per_booking.withColumn("computed", computed)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("booking_id", "recorded", "computed", "reason")
    )


def promo_effect(transactions: DataFrame) -> DataFrame:
    """Baskets with versus without a promotion code, per payment method (distinct bookings).

    Per (payment_method, with_promo): orders, mean basket revenue over baskets
    with revenue, mean items per basket, and mean discount read from
    promo_amount.
    """
    per_booking = booking_totals(
        transactions.withColumn("payment_method", lower_trim("payment_method"))
        .withColumn("with_promo", F.coalesce(upper_trim("promo_code") != "", F.lit(False)))
        .withColumn("discount", lenient_decimal("promo_amount")),
        ("payment_method", "with_promo", "discount"),
    )
    return per_booking.groupBy("payment_method", "with_promo").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("revenue").alias("avg_basket_revenue"),
        F.avg("items").alias("avg_items"),
        F.avg("discount").alias("avg_discount"),
    )


def new_vs_returning_revenue(transactions: DataFrame) -> DataFrame:
    """Per UTC day: orders and revenue from customers' first bookings versus later ones.

    Over distinct bookings with a customer and a readable time. A booking is
    new when it is at its customer's earliest order instant (bookings tied at
    that instant are all new). Bookings are summed per customer and instant
    first, and each customer's first instant is joined on both, so the orders
    of a very busy customer spread over all tasks.
    """
    per_instant = (
        booking_totals(transactions.withColumn("ordered_at", parse_instant("created_at")),
                       ("customer_id", "ordered_at"))
        .filter(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy("customer_id", "ordered_at")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )
    first = per_instant.groupBy("customer_id").agg(F.min("ordered_at").alias("ordered_at"))
    tagged = per_instant.join(first.withColumn("first", F.lit(True)),
                              ["customer_id", "ordered_at"], "left")
    new = F.coalesce(F.col("first"), F.lit(False))

    def total(column: str, wanted, zero) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.col(column))), F.lit(zero))

    return tagged.groupBy(utc_date("ordered_at").alias("day")).agg(
        total("orders", new, 0).cast("bigint").alias("new_orders"),
        total("revenue", new, 0.0).alias("new_revenue"),
        total("orders", ~new, 0).cast("bigint").alias("returning_orders"),
        total("revenue", ~new, 0.0).alias("returning_revenue"),
    )
