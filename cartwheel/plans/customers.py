"""Batch jobs over shoppers and their bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import accounts, customers, recommendations
from cartwheel.session import work_folder
from cartwheel.sources.tables import read_fact, read_table


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of 2025-06-01."""
    return customers.customer_rfm(read_fact(spark, folder, "transactions"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments over standardised RFM features."""
    return customers.customer_segments(read_fact(spark, folder, "transactions"))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering shoppers per sign-up cohort and order month."""
    return customers.signup_cohort_retention(
        read_table(spark, folder, "shoppers"), read_fact(spark, folder, "transactions")
    )


def shopper_profile_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rule breaches (email, birthdate, gender) that quarantine a shopper.

    Writes the clean shoppers and the breaches to two tables in the work folder.
    """
    work = work_folder(spark, "shopper-split")
    split = customers.split_shoppers(read_table(spark, folder, "shoppers"))
    customers.write_shopper_split(*split, f"{work}/clean", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Per repeat customer: orders and median/mean days between consecutive orders."""
    return customers.repeat_purchase_intervals(read_fact(spark, folder, "transactions"))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts linked by bookings in two or more common sessions."""
    return accounts.linked_accounts(read_fact(spark, folder, "transactions"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten products for each customer that they have not bought, best first."""
    return recommendations.product_recommendations(read_fact(spark, folder, "transactions"))
