"""Messages per hourly event-time window and event name, kept current as the stream runs.

Window counts live in checkpointed streaming state. Each micro-batch writes the
windows it changed (update mode) to ``<output>/batch_id=N``; a batch replayed
after a restart overwrites its own folder, so the table stays exact. The
current count of a window is the one from the highest batch that wrote it.
Every ``compact_every`` batches the current counts are written as a snapshot
(``<output>/_snapshots/upto=N``), so readers combine the newest snapshot with
the batches after it instead of every batch ever written. Every message counts,
however late: there is no watermark that one wrong clock could push ahead of all
others, and state stays at one row per window and event name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.payload import first_value
from cartwheel.operators.messages import parse_messages
from cartwheel.sources.topics import Topic, read_topic_stream


def window_counts(envelopes: DataFrame, width: str = "1 hour") -> DataFrame:
    """(window_start, window_end, event_name, messages) over messages with an event time."""
    parsed = parse_messages(envelopes).select(
        "event_time", first_value("json", "event_name").alias("event_name")
    ).filter(F.col("event_time").isNotNull())
    counted = parsed.groupBy(F.window("event_time", width).alias("w"), "event_name").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "event_name",
        "messages",
    )


def start_window_counts(spark: SparkSession, topic: Topic, output_path: str,
                        checkpoint_path: str, trigger: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Start the windowed count stream, writing changed windows per micro-batch."""
    counts = window_counts(read_topic_stream(spark, topic))
    root = output_path.rstrip("/")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            snapshot = current_window_counts(batch.sparkSession, root, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{root}/_snapshots/upto={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_changes)
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _latest_snapshot(spark: SparkSession, root: str, upto: int | None):
    try:
        snapshots = spark.read.parquet(f"{root}/_snapshots")
    except AnalysisException:
        return None, -1
    if upto is not None:
        snapshots = snapshots.filter(F.col("upto") <= upto)
    newest = snapshots.agg(F.max("upto")).first()[0]
    if newest is None:
        return None, -1
    return snapshots.filter(F.col("upto") == newest).drop("upto"), newest


def current_window_counts(spark: SparkSession, output_path: str,
                          upto: int | None = None) -> DataFrame:
    """The latest count of every window written by the stream (up to batch ``upto``)."""
    root = output_path.rstrip("/")
    snapshot, since = _latest_snapshot(spark, root, upto)
    changes = spark.read.parquet(root).filter(F.col("batch_id") > since)
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    changes = changes.select("window_start", "window_end", "event_name", "messages",
                             F.col("batch_id").cast("bigint").alias("batch_id"))
    if snapshot is not None:
        changes = snapshot.select(
            "window_start", "window_end", "event_name", "messages",
            F.lit(since).cast("bigint").alias("batch_id"),
        ).unionByName(changes)
    latest = changes.groupBy("window_start", "event_name").agg(
        F.max_by(F.struct("window_end", "messages"), "batch_id").alias("last")
    )
    return latest.select(
        "window_start", F.col("last.window_end").alias("window_end"), "event_name",
        F.col("last.messages").alias("messages"),
    )
