"""Batch jobs over the shop's catalogue, shoppers and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import baskets, catalogue, revenue, sales
from cartwheel.session import work_folder
from cartwheel.sources.tables import load_tables, read_fact, read_table


FACT_TABLES = ("transactions",)


def _tables(spark: SparkSession, folder: str, *names: str):
    return [read_fact(spark, folder, n) if n in FACT_TABLES else read_table(spark, folder, n)
            for n in names]


def top_categories(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Top ``top_n`` category label pairs by revenue over raw baskets."""
    product, category, transactions = _tables(spark, folder, "product", "category", "transactions")
    return revenue.top_categories(product, category, transactions, top_n)


def top_categories_from_csv(spark: SparkSession, folder: str, top_n: int = 10):
    """Top categories over the shop's CSV exports in ``folder``; None (with a warning) if one is missing."""
    tables = load_tables(spark, folder, ("category", "product", "transactions"))
    return revenue.top_categories(tables["product"], tables["category"], tables["transactions"],
                                  top_n)


def transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Priced order lines, one per basket item, other transaction columns kept."""
    (transactions,) = _tables(spark, folder, "transactions")
    return baskets.transaction_lines(transactions)


def category_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every category label pair ranked by revenue, with its 1-based rank."""
    product, category, transactions = _tables(spark, folder, "product", "category", "transactions")
    return revenue.category_revenue_ranked(product, category, transactions)


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue per label pair, per top-level label and in total."""
    product, category, transactions = _tables(spark, folder, "product", "category", "transactions")
    return revenue.category_revenue_rollup(product, category, transactions)


def basket_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose basket is missing, malformed or has incomplete items.

    Writes the usable rows and the others to two tables in the work folder.
    """
    (transactions,) = _tables(spark, folder, "transactions")
    work = work_folder(spark, "basket-split")
    baskets.write_basket_split(*baskets.split_baskets(transactions), f"{work}/clean", f"{work}/quarantine")
    bad = spark.read.parquet(f"{work}/quarantine")
    return bad.select("booking_id", "reason").dropDuplicates(["booking_id"])


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings per basket size."""
    (transactions,) = _tables(spark, folder, "transactions")
    return baskets.basket_size_distribution(transactions)


def distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per booking, repeated exports dropped."""
    (transactions,) = _tables(spark, folder, "transactions")
    return baskets.distinct_rows(transactions, "booking_id")


def unmatched_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue per basket product id missing from the catalogue."""
    transactions, product = _tables(spark, folder, "transactions", "product")
    return revenue.unmatched_product_lines(transactions, product)


def products_without_category(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows whose category is missing or unknown."""
    product, category = _tables(spark, folder, "product", "category")
    return catalogue.products_without_category(product, category)


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids held by several catalogue rows."""
    (product,) = _tables(spark, folder, "product")
    return catalogue.duplicate_product_ids(product)


def category_label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Label pairs shared by several category ids, and repeated category ids."""
    (category,) = _tables(spark, folder, "category")
    return catalogue.category_label_collisions(category)


def transaction_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose recorded total disagrees with their lines, fee and promotion."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.transaction_total_mismatch(transactions)


def price_deviation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sold more than 50% away from the catalogue list price."""
    transactions, product = _tables(spark, folder, "transactions", "product")
    return revenue.price_deviation_lines(transactions, product)


def approx_distinct_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per category label pair (HLL sketches)."""
    product, category, transactions = _tables(spark, folder, "product", "category", "transactions")
    return revenue.approx_distinct_customers_by_category(product, category, transactions)


def category_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per category label pair."""
    product, category, transactions = _tables(spark, folder, "product", "category", "transactions")
    return revenue.category_customer_counts(product, category, transactions)


def basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate basket value quantiles per payment method."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.basket_value_quantiles(transactions)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all units sold."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.heavy_hitter_products(transactions)


def price_stats_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Selling price range and mean per product."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.price_stats_by_product(transactions)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue products inside each category label pair."""
    product, category, transactions = _tables(spark, folder, "product", "category", "transactions")
    return revenue.top_products_per_category(product, category, transactions)


def top_products_by_revenue(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """The best-selling products by revenue."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.top_products_by_revenue(transactions, top_n)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per UTC day."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.daily_revenue(transactions)


def cumulative_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with its running total."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.cumulative_daily_revenue(transactions)


def revenue_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per payment method and status."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.revenue_by_payment_method(transactions)


def promo_code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, discount and revenue per promotion code."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.promo_code_usage(transactions)


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and first/last order per customer."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.customer_revenue(transactions)


def promo_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with versus without a promotion code, per payment method."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.promo_effect(transactions)


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and revenue from first bookings versus repeat bookings."""
    (transactions,) = _tables(spark, folder, "transactions")
    return revenue.new_vs_returning_revenue(transactions)


def basket_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and margin per category label pair."""
    return sales.basket_margin(*_tables(spark, folder, "product", "category", "transactions", "product_cost"))


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's sold units that customers sent back."""
    return sales.product_return_rate(*_tables(spark, folder, "transactions", "returns"))


def sales_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers, buyers, orders and revenue per home location."""
    return sales.sales_by_location(*_tables(spark, folder, "transactions", "shoppers"))
