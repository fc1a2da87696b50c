"""Click-topic message operators: decode, inspect, widen and monitor.

Input is a DataFrame of topic envelopes (batch or stream). Decoding never
raises: invalid UTF-8 becomes U+FFFD, payloads that are not JSON objects give
a null map, and unreadable event times give null, so one bad message cannot
stop a job or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payload import (
    first_value,
    message_text,
    numeric_count,
    numeric_sum,
    parse_payload,
    payload_event_time,
    payload_seconds,
)
from cartwheel.functions.times import utc_date, utc_hour
from cartwheel.operators.scoring import threshold_prediction

# Payload keys of a click message, as the shop's producer writes them.
CLICK_MESSAGE_KEYS = ("session_id", "event_name", "event_time", "event_id", "traffic_source",
                      "event_metadata", "ts")


def parse_messages(envelopes: DataFrame, keep=()) -> DataFrame:
    """The parsed stream: value (text), timestamp, json (payload map), event_time.

    ``keep`` names envelope columns (such as partition, offset) to carry along.
    """
    text = envelopes.select(*keep, message_text("value").alias("value"), "timestamp")
    with_json = text.withColumn("json", parse_payload("value"))
    return with_json.withColumn("event_time", payload_event_time("json"))


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message: position, text, epoch seconds, event time, name, session."""
    parsed = envelopes.select(
        "partition", "offset", "timestamp", message_text("value").alias("value")
    ).withColumn("_json", parse_payload("value"))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        payload_seconds("_json").alias("ts"),
        payload_event_time("_json").alias("event_time"),
        first_value("_json", "event_name").alias("event_name"),
        first_value("_json", "session_id").alias("session_id"),
    )


def redelivered_messages(envelopes: DataFrame) -> DataFrame:
    """Message values sent more than once, with copies, partitions and first/last timestamps.

    Copies are first counted per value and partition where they are read, so a
    value that is sent very often reaches the shuffle as a few rows. Messages
    without a value have nothing to compare and are left out.
    """
    per_partition = envelopes.filter(F.col("value").isNotNull()).groupBy("value", "partition").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return (
        per_partition.groupBy("value")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("partition").alias("partitions"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_message_report(envelopes: DataFrame, limit_seconds: float = 3600) -> DataFrame:
    """Messages whose event time lags their broker timestamp by more than ``limit_seconds``."""
    decoded = decode_messages(envelopes)
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6
    return (
        decoded.select("partition", "offset", "timestamp", "event_time", lag.alias("lag_seconds"))
        .filter(F.col("event_time").isNotNull() & (F.col("lag_seconds") > limit_seconds))
    )


def payload_numeric_sums(envelopes: DataFrame, exclude_keys=("ts",)) -> DataFrame:
    """Per message: the scorer's numeric sum and the number of values summed."""
    parsed = envelopes.select(
        "partition", "offset", parse_payload(message_text("value")).alias("_json")
    )
    return parsed.select(
        "partition",
        "offset",
        numeric_sum("_json", tuple(exclude_keys)).alias("numeric_sum"),
        numeric_count("_json", tuple(exclude_keys)).alias("numeric_values"),
    )


def prediction_rate_hourly(envelopes: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Messages and positive threshold predictions per UTC hour of broker time."""
    parsed = envelopes.select(
        "timestamp", parse_payload(message_text("value")).alias("json")
    ).withColumn("prediction", threshold_prediction("json", threshold))
    return (
        parsed.groupBy(utc_hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("prediction").cast("bigint").alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("messages"))
    )


def scorer_accuracy_daily(envelopes: DataFrame, transactions: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per UTC day of a session's first message: sessions, those predicted to book, those that did, and both.

    A session is predicted when the threshold rule predicts 1 for any of its
    messages; messages without a session id take no part. Precision and recall
    are null where nothing was predicted or booked.
    """
    parsed = envelopes.select("timestamp", parse_payload(message_text("value")).alias("json"))
    sessions = (
        parsed.select("timestamp", first_value("json", "session_id").alias("session_id"),
                      threshold_prediction("json", threshold).alias("prediction"))
        .filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("timestamp").alias("start"), F.max("prediction").alias("predicted"))
    )
    booked = transactions.select("session_id").distinct().withColumn("booked", F.lit(1))
    days = sessions.join(booked, "session_id", "left").groupBy(utc_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.count("booked").alias("booked"),
        F.coalesce(F.sum(F.col("predicted") * F.col("booked")), F.lit(0)).cast("bigint").alias("hits"),
    )
    return days.withColumns({name: F.when(F.col(of) > 0, F.col("hits") / F.col(of))
                             for name, of in {"precision": "predicted", "recall": "booked"}.items()})


def message_key_inventory(envelopes: DataFrame) -> DataFrame:
    """Payload keys with the number of messages carrying each and with a non-null first value."""
    parsed = envelopes.select(parse_payload(message_text("value")).alias("_json")).filter(
        F.col("_json").isNotNull()
    )
    keys = parsed.select("_json", F.explode(F.array_distinct(F.map_keys("_json"))).alias("key_name"))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.try_element_at(F.col("_json"), F.col("key_name"))).alias("non_null"),
    )


def topic_partition_summary(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): count, offset range, gaps, time range, unreadable payloads."""
    parsed = envelopes.select(
        "topic", "partition", "offset", "timestamp",
        parse_payload(message_text("value")).alias("_json"),
    )
    return (
        parsed.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count(F.when(F.col("_json").isNull(), F.lit(1))).alias("bad_messages"),
        )
        .withColumn(
            "missing_offsets",
            F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"),
        )
        .select(
            "topic", "partition", "messages", "first_offset", "last_offset", "missing_offsets",
            "first_timestamp", "last_timestamp", "bad_messages",
        )
    )


def first_messages(envelopes: DataFrame, n: int | None = 100) -> DataFrame:
    """The first ``n`` messages by (timestamp, partition, offset); None or 0 keeps all.

    A positive ``n`` plans as one top-k step: each task keeps its own first n.
    """
    if not n:
        return envelopes
    return envelopes.orderBy("timestamp", "partition", "offset").limit(n)


def payload_keys(envelopes: DataFrame) -> list[str]:
    """Distinct payload keys, sorted; each becomes a column of the wide table."""
    keys = (
        envelopes.select(
            F.explode(F.map_keys(parse_payload(message_text("value")))).alias("k")
        )
        .distinct()
        .orderBy("k")
        .collect()
    )
    return [r["k"] for r in keys]


def column_names(keys: list[str], taken: tuple[str, ...]) -> list[str]:
    """A column name for each key, none equal to another or to a ``taken`` one ignoring case.

    Keys keep their own name where they can. Otherwise ``_2``, ``_3`` and so on
    is added, to the first number that is free.
    """
    used = {t.lower() for t in taken}
    own = {k.lower() for k in keys}
    names = []
    for key in keys:
        name, n = key, 1
        while name.lower() in used or n > 1 and name.lower() in own:
            n += 1
            name = f"{key}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def widen_messages(envelopes: DataFrame, keys=None) -> DataFrame:
    """One text column per payload key (first value; null when absent), sorted by name.

    With ``keys`` None the keys are discovered from the messages. Messages
    without a payload give a row whose key columns are all null. Keys that
    differ in case only, or are called like an envelope column, are numbered:
    ``Id`` and ``id`` give the columns ``Id`` and ``id_2``.
    """
    names = sorted(keys) if keys is not None else payload_keys(envelopes)
    parsed = envelopes.select(
        "partition", "offset", "timestamp", parse_payload(message_text("value")).alias("_json")
    )
    kept = ("partition", "offset", "timestamp")
    return parsed.select(
        *kept, *[first_value("_json", k).alias(c) for k, c in zip(names, column_names(names, kept))]
    )


def topic_sample_table(envelopes: DataFrame, n: int = 100, keys=CLICK_MESSAGE_KEYS) -> DataFrame:
    """The first ``n`` messages (0 = all) widened to one text column per payload key."""
    return widen_messages(first_messages(envelopes, n), keys)
