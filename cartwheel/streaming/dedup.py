"""Drop repeated deliveries of the same click event from the topic stream.

The key is the payload's ``event_id`` when it is text, else the value bytes in
hex. Seen keys live in checkpointed streaming state, so a restart neither
forgets nor re-emits a key.

Two modes:

* exact (default, ``horizon=None``): every key seen is remembered, so the
  result holds one row per key whatever the arrival order. State grows with
  the number of distinct keys; use the RocksDB state store for large topics.
* bounded (``horizon="1 hour"`` etc.): keys are kept for ``horizon`` of broker
  time after their first copy (``dropDuplicatesWithinWatermark``). State stays
  bounded, but a message whose timestamp is more than ``horizon`` behind the
  newest one seen counts as late and is dropped, so the horizon must cover the
  copy spread and how far partitions run behind each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.payload import first_value, message_text, parse_payload
from cartwheel.sources.topics import Topic, read_topic_stream


def dedup_key() -> Column:
    """Payload event_id when present, else the value bytes as lower-case hex."""
    event_id = first_value(parse_payload(message_text("value")), "event_id")
    return F.coalesce(event_id, F.lower(F.hex("value")))


def deduplicated(envelopes: DataFrame, horizon: str | None = None) -> DataFrame:
    """Envelopes reduced to one message per dedup key (stream or batch)."""
    keyed = envelopes.select(dedup_key().alias("dedup_key"), "value", "partition", "offset",
                             "timestamp")
    if envelopes.isStreaming and horizon:
        keyed = keyed.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(
            ["dedup_key"]
        )
    else:
        keyed = keyed.dropDuplicates(["dedup_key"])
    return keyed.select("dedup_key", "value", "partition", "offset")


def start_dedup(spark: SparkSession, topic: Topic, output_path: str, checkpoint_path: str,
                horizon: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Start the dedup stream, appending first copies to a Parquet folder."""
    stream = deduplicated(read_topic_stream(spark, topic), horizon)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
