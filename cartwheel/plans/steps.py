"""Single pipeline steps as jobs over the stored tables, for inspecting one stage.

Each job reads whole tables from ``folder`` and returns what one step of the
batch ranking, the backfill or the scoring stream produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import backfill, catalogue, messages
from cartwheel.operators.baskets import BASKET_COLUMN, transaction_lines
from cartwheel.operators.scoring import threshold_scorer
from cartwheel.plans.messages import folder_topic
from cartwheel.sources.tables import read_fact, read_table, spread
from cartwheel.sources.topics import read_topic

BACKFILL_START = 1748736000


def product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows cut to (product_id int, category_id); unreadable ids are null."""
    return catalogue.product_keys(read_table(spark, folder, "product"))


def labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of every transactions row joined left to products and categories."""
    lines = transaction_lines(read_fact(spark, folder, "transactions").select(
        "booking_id", BASKET_COLUMN))
    dim = catalogue.product_dimension(read_table(spark, folder, "product"),
                                      read_table(spark, folder, "category"))
    return lines.join(dim, "product_id", "left").select(
        "booking_id", "product_id", "quantity", "price", "revenue", "category_id",
        "cat_level1", "cat_level2",
    )


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The click log as stamped JSON messages (position, ts, value), without publishing."""
    return backfill.backfill_messages(read_fact(spark, folder, "click_stream"), BACKFILL_START)


def stamp_event_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Each click row's send-time seconds in (event_id, session_id) order."""
    return encode_messages(spark, folder).select("position", "ts")


def first_messages(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` stored messages by timestamp, partition and offset."""
    return messages.first_messages(read_topic(spark, folder_topic(folder)), n).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def messages_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message widened to one text column per payload key found."""
    return messages.widen_messages(spread(read_topic(spark, folder_topic(folder))))


def threshold_score(spark: SparkSession, folder: str, threshold: float = 1.0) -> DataFrame:
    """Every stored message scored in batch with the threshold rule (ts included)."""
    envelopes = spread(read_topic(spark, folder_topic(folder)))
    parsed = messages.parse_messages(envelopes, keep=("partition", "offset"))
    return threshold_scorer(threshold)(parsed).select(
        "partition", "offset", "event_time", "prediction")


def numeric_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored message, the numeric sum the threshold rule compares (ts included)."""
    return messages.payload_numeric_sums(spread(read_topic(spark, folder_topic(folder))), ())
