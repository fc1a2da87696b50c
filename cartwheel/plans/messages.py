"""Batch jobs over the stored click topic (``topic_messages`` envelopes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import messages
from cartwheel.sources.tables import read_fact, spread, stored_path
from cartwheel.sources.topics import Topic, read_topic

TOPIC_NAME = "shop.clickstream.v1"


def folder_topic(folder: str, table: str = "topic_messages",
                 min_partitions: int | None = None) -> Topic:
    """The click topic stored as ``<folder>/<table>.parquet`` envelopes, a file or a folder of files."""
    return Topic(TOPIC_NAME, path=stored_path(folder, table), min_partitions=min_partitions)


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_topic(spark, folder_topic(folder)))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text, epoch seconds, event time, name and session per message."""
    return messages.decode_messages(_envelopes(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values the producer sent more than once."""
    return messages.redelivered_messages(_envelopes(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event time lags the broker time by more than an hour."""
    return messages.late_message_report(_envelopes(spark, folder))


def payload_numeric_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per message, the scorer's numeric sum without the ``ts`` key."""
    return messages.payload_numeric_sums(_envelopes(spark, folder), exclude_keys=("ts",))


def prediction_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and positive predictions (threshold 1.0) per hour of broker time."""
    return messages.prediction_rate_hourly(_envelopes(spark, folder), threshold=1.0)


def message_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Payload keys and how many messages carry each."""
    return messages.message_key_inventory(_envelopes(spark, folder))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: counts, offset range and gaps, time range, unreadable messages."""
    return messages.topic_partition_summary(_envelopes(spark, folder))


def topic_sample_table(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first 100 messages widened to one column per click payload key."""
    return messages.topic_sample_table(_envelopes(spark, folder), n)


def scorer_accuracy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, sessions that the threshold rule (1.0) predicted to book and sessions that did."""
    return messages.scorer_accuracy_daily(_envelopes(spark, folder), read_fact(spark, folder, "transactions"), 1.0)
