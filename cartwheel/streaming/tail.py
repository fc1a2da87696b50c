"""Follow a topic as decoded messages without blocking the caller.

``TopicTail.start`` returns at once; the stream runs in Spark's own threads and
appends (partition, offset, timestamp, value) rows to a Parquet folder with a
checkpoint. It starts from the earliest offset or only at new messages, and an
optional cap stops delivery after that many messages. ``stop`` ends it at any
time; ``read`` returns what was delivered so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.payload import message_text
from cartwheel.sources.topics import Topic, read_topic_stream


@dataclass
class TopicTail:
    """A running tail of one topic."""

    spark: SparkSession
    topic: Topic
    output_path: str
    checkpoint_path: str
    starting: str = "earliest"
    cap: int = 0
    query: StreamingQuery | None = None

    def start(self) -> "TopicTail":
        """Start following the topic and return immediately."""
        envelopes = read_topic_stream(
            self.spark, self.topic, self.starting,
            remember=f"{self.checkpoint_path.rstrip('/')}-start")
        decoded = envelopes.select(
            "partition", "offset", "timestamp", message_text("value").alias("value")
        )
        if self.cap and self.cap > 0:
            decoded = decoded.limit(self.cap)
        self.query = (
            decoded.writeStream.format("parquet")
            .option("path", self.output_path)
            .option("checkpointLocation", self.checkpoint_path)
            .outputMode("append")
            .start()
        )
        return self

    def catch_up(self) -> None:
        """Block until everything available now has been delivered."""
        if self.query is not None:
            self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop following; delivered rows stay readable."""
        if self.query is not None:
            self.query.stop()

    def read(self) -> DataFrame:
        """The messages delivered so far."""
        return self.spark.read.parquet(self.output_path)
