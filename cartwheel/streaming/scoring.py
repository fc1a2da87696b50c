"""The scoring stream: topic -> decode -> event time -> score -> checkpointed Parquet log.

The stream is stateless. Progress (source offsets or files seen, and the file
sink's commit log) lives in the checkpoint folder, so a restart resumes where
the last committed micro-batch ended and every message lands in the log once.
Readers must read the log with Spark, which honours the sink's commit log
(``_spark_metadata``) and ignores files of uncommitted batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.messages import parse_messages
from cartwheel.operators.scoring import Scorer, score
from cartwheel.sources.topics import Topic, read_topic_stream

# Columns of the scored log when no custom scorer changes them.
LOG_COLUMNS = ("value", "timestamp", "json", "event_time", "prediction")


def scored_stream(spark: SparkSession, topic: Topic, scorer: Scorer | None = None,
                  starting: str = "earliest", max_per_trigger: int | None = None) -> DataFrame:
    """The parsed topic stream with the scorer's output (``prediction`` 0 without one)."""
    envelopes = read_topic_stream(spark, topic, starting, max_per_trigger)
    return score(parse_messages(envelopes), scorer)


def _trigger(writer, trigger):
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_scoring(spark: SparkSession, topic: Topic, output_path: str, checkpoint_path: str,
                  scorer: Scorer | None = None, trigger: str | None = None,
                  query_name: str | None = None,
                  max_per_trigger: int | None = None) -> StreamingQuery:
    """Start the scoring stream, appending to ``output_path``; returns the running query.

    ``trigger`` is None (as fast as data arrives), ``"available_now"`` (process
    what is there, then stop) or a processing-time interval such as ``"10 seconds"``.
    """
    stream = scored_stream(spark, topic, scorer, "earliest", max_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; raise if it failed or ran longer than ``timeout_s``."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed rows of a scored log."""
    return spark.read.parquet(output_path)
