"""Visits on the click topic, kept current however late messages arrive.

A visit ends when its session is silent for longer than ``gap``. Messages of one
session in the same ``gap``-long slot of time always belong together, so the
stream keeps one row of state for each session and slot: first and last message
and their number. A late message changes its own slot only, yet may extend a
visit or join two, because visits are put together from the slots when they are
read. A busy session is reduced to its slots inside each task before any
shuffle. There is no watermark that one wrong clock could push ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.payload import first_value
from cartwheel.operators.messages import parse_messages
from cartwheel.sources.topics import Topic, read_topic_stream
from cartwheel.streaming.changes import current_rows, start_changes

GAP_SECONDS = 1800
SLOT = ["session_id", "slot"]


def visit_slots(envelopes: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """(session_id, slot, first, last, messages) over messages with a session and an event time."""
    parsed = parse_messages(envelopes).select(first_value("json", "session_id").alias("session_id"), "event_time")
    slot = F.floor(F.unix_micros("event_time") / (gap * 1_000_000)).alias("slot")
    return parsed.filter("session_id is not null and event_time is not null").groupBy("session_id", slot).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("messages"))


def visits(slots: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """(session_id, visit_start, visit_end, messages): slots put together where no gap parts them."""
    order = Window.partitionBy("session_id").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = F.when(silence > gap * 1_000_000, 1).otherwise(0)
    return (slots.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(order))
            .groupBy("session_id", "visit")
            .agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("messages").alias("messages"))
            .drop("visit"))


def start_visits(spark: SparkSession, topic: Topic, output_path: str, checkpoint_path: str, gap: int = GAP_SECONDS,
                 trigger: str | None = None) -> StreamingQuery:
    """Start cutting the topic into visits; ``current_visits`` reads them at any time."""
    return start_changes(visit_slots(read_topic_stream(spark, topic), gap), SLOT, output_path, checkpoint_path, trigger)


def current_visits(spark: SparkSession, output_path: str, gap: int = GAP_SECONDS) -> DataFrame:
    """All visits as of the last finished micro-batch."""
    return visits(current_rows(spark, output_path, SLOT), gap)
