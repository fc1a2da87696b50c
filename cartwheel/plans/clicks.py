"""Batch jobs over the click log (joined to baskets where a report needs sales)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions.times import parse_instant
from cartwheel.operators import clicks
from cartwheel.operators.revenue import booking_lines, booking_totals
from cartwheel.operators.catalogue import product_dimension
from cartwheel.sources.tables import read_fact, read_table


def distinct_click_events(spark: SparkSession, folder: str) -> DataFrame:
    """The click log with repeated deliveries removed."""
    return clicks.distinct_click_events(read_fact(spark, folder, "click_stream"))


def event_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per UTC hour and event name."""
    return clicks.event_counts_hourly(read_fact(spark, folder, "click_stream"))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per browsing session."""
    return clicks.session_summary(read_fact(spark, folder, "click_stream"))


def conversion_funnel_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per traffic source that viewed, carted and booked."""
    return clicks.conversion_funnel_by_source(read_fact(spark, folder, "click_stream"))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that added to cart but never booked."""
    return clicks.cart_abandonment(read_fact(spark, folder, "click_stream"))


def search_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised search phrases with search and session counts."""
    return clicks.search_keyword_counts(read_fact(spark, folder, "click_stream"))


def event_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one event name directly following another within a session."""
    return clicks.event_transition_counts(read_fact(spark, folder, "click_stream"))


def approx_distinct_sessions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions per UTC day."""
    return clicks.approx_distinct_sessions_daily(read_fact(spark, folder, "click_stream"))


def session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration."""
    return clicks.session_duration_quantiles(read_fact(spark, folder, "click_stream"))


def crawler_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with more than 100 distinct events."""
    return clicks.crawler_sessions(read_fact(spark, folder, "click_stream"))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: detail views, cart adds and units sold."""
    click_stream = read_fact(spark, folder, "click_stream")
    lines = booking_lines(read_fact(spark, folder, "transactions"))
    return clicks.product_funnel(click_stream, lines)


def traffic_source_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and revenue per traffic source of the booking's session."""
    bookings = booking_totals(read_fact(spark, folder, "transactions"), ("session_id",))
    return clicks.traffic_source_revenue(bookings, read_fact(spark, folder, "click_stream"))


def abandoned_cart_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: cart adds and their value in sessions that never booked."""
    return clicks.abandoned_cart_value(read_fact(spark, folder, "click_stream"))


def booking_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from a session's first click to its booking, per traffic source."""
    transactions = read_fact(spark, folder, "transactions")
    bookings = booking_totals(
        transactions.withColumn("ordered_at", parse_instant("created_at")),
        ("session_id", "ordered_at"),
    )
    return clicks.booking_lag(bookings, read_fact(spark, folder, "click_stream"))


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Detail views, cart adds and units sold per category label pair."""
    funnel = product_funnel(spark, folder)
    dimension = product_dimension(read_table(spark, folder, "product"),
                                  read_table(spark, folder, "category"))
    return clicks.category_conversion(funnel, dimension)


def search_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per normalised search phrase and the share of them that booked."""
    return clicks.search_to_purchase(read_fact(spark, folder, "click_stream"))


def conversion_by_hour_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and booked sessions per weekday and UTC hour of the first click."""
    return clicks.conversion_by_hour_and_weekday(read_fact(spark, folder, "click_stream"))


def search_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Products opened after each normalised search phrase, with views and sessions."""
    return clicks.search_product_views(read_fact(spark, folder, "click_stream"))
