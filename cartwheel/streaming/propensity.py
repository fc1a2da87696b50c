"""Score browsing sessions from the click topic with a fitted propensity model.

Session features (browsing event counts, size, duration, web flag) are kept as
streaming aggregation state per session, updated map-side first so a crawler
session holding a large share of messages is reduced inside each task. Each
micro-batch scores the sessions it changed with the model and writes them to
``<output>/batch_id=N`` (replays overwrite their own folder); a session's
current score is the one from the newest batch that wrote it. Repeated
deliveries of one event (same payload event_id) are counted once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.models import message_events, score_sessions, session_features
from cartwheel.sources.topics import Topic, read_topic_stream


def start_session_scoring(spark: SparkSession, topic: Topic, model: PipelineModel,
                          output_path: str, checkpoint_path: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Start scoring sessions as their messages arrive."""
    features = session_features(message_events(read_topic_stream(spark, topic)))
    root = output_path.rstrip("/")

    def write_scores(batch: DataFrame, batch_id: int) -> None:
        sized = batch.withColumn("events", F.round(F.expm1("log_events")).cast("bigint"))
        scored = score_sessions(model, sized, keep=("events",))
        scored.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = (
        features.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_scores)
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def current_session_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Each session's newest score: session_id, events, booking_probability, prediction."""
    written = spark.read.parquet(output_path)
    latest = written.groupBy("session_id").agg(
        F.max_by(F.struct("events", "booking_probability", "prediction"), "batch_id").alias("s"))
    return latest.select("session_id", "s.events", "s.booking_probability", "s.prediction")
