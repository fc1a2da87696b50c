"""Click topics: read and publish message envelopes over Kafka or a Parquet folder.

Both transports expose the same envelope columns as Spark's Kafka source:
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, timestampType int``.

* Kafka: ``Topic(name, bootstrap_servers=...)`` uses Spark's Kafka connector
  (it must be on the classpath). Offsets, checkpoints and exactly-once file
  output work as Spark documents them; the Kafka sink is at-least-once.
* Folder: ``Topic(name, path=...)`` keeps envelopes as Parquet files in one
  folder (optionally filtered by file name with ``glob``). A stream over it
  picks up new files as they are written; publishing appends files with dense
  per-partition offsets after the ones already there.

``min_partitions`` asks for at least that many tasks per micro-batch: Kafka
splits its partitions' offset ranges (no shuffle); a folder stream, whose
splits are whole Parquet row groups, is round-robin repartitioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Kafka topic or a folder of Parquet envelopes."""

    name: str
    bootstrap_servers: str | None = None
    path: str | None = None
    glob: str | None = None
    partitions: int = 3
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _kafka_options(topic: Topic) -> dict:
    opts = {"kafka.bootstrap.servers": topic.bootstrap_servers, "subscribe": topic.name}
    if topic.min_partitions:
        opts["minPartitions"] = str(topic.min_partitions)
    opts.update(topic.options)
    return opts


def _folder_reader(reader, topic: Topic):
    reader = reader.schema(ENVELOPE)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    for k, v in topic.options.items():
        reader = reader.option(k, v)
    return reader


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything the topic holds when the read starts, as a bounded table."""
    if topic.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**_kafka_options(topic))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return _folder_reader(spark.read, topic).parquet(topic.path)


def latest_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    """Highest offset per partition right now (one small row per partition)."""
    rows = read_topic(spark, topic).groupBy("partition").agg(F.max("offset").alias("o")).collect()
    return {r["partition"]: r["o"] for r in rows}


def _after(offsets: dict[int, int]) -> Column:
    if not offsets:
        return F.lit(True)
    pairs = [x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]
    known = F.try_element_at(F.create_map(*pairs), F.col("partition"))
    return known.isNull() | (F.col("offset") > known)


def remembered_offsets(spark: SparkSession, topic: Topic, path: str) -> dict[int, int]:
    """The latest offsets at the first call for ``path``; later calls read them from there."""
    try:
        rows = spark.read.parquet(path).collect()
    except AnalysisException:
        offsets = latest_offsets(spark, topic)
        spark.createDataFrame(list(offsets.items()), "partition int, offset long").write.parquet(path)
        return offsets
    return {r["partition"]: r["offset"] for r in rows}


def read_topic_stream(spark: SparkSession, topic: Topic, starting: str = "earliest",
                      max_per_trigger: int | None = None, remember: str | None = None) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset or only new messages.

    A stream that starts at the latest offsets and may be restarted names a
    path in ``remember``: a restart then goes on from the first start's offsets
    and the checkpoint, and misses nothing sent while it was stopped. (Kafka
    keeps them in the checkpoint by itself.)
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**_kafka_options(topic))
        reader = reader.option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = _folder_reader(spark.readStream, topic)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    stream = reader.parquet(topic.path)
    if starting == "latest":
        start = remembered_offsets(spark, topic, remember) if remember else latest_offsets(spark, topic)
        stream = stream.filter(_after(start))
    if topic.min_partitions:
        stream = stream.repartition(topic.min_partitions)
    return stream


def publish(messages: DataFrame, topic: Topic, position: str | None = None,
            timestamp: str | None = None) -> None:
    """Append unkeyed messages (column ``value``, binary or text) to the topic.

    For a folder topic, messages are spread over ``topic.partitions`` by
    ``position`` (a dense 0-based order column; round robin) and take dense
    offsets after those already in each partition. ``timestamp`` names the
    producer-time column; without it the write time is used.
    """
    value = F.col("value").cast("binary")
    if topic.is_kafka:
        (
            messages.select(value.alias("value"))
            .write.format("kafka")
            .options(**{"kafka.bootstrap.servers": topic.bootstrap_servers, "topic": topic.name})
            .options(**topic.options)
            .save()
        )
        return
    if position is None:
        raise ValueError("a folder topic needs a dense position column to assign offsets")
    spark = messages.sparkSession
    try:
        base = latest_offsets(spark, topic)
    except AnalysisException:
        base = {}
    n = topic.partitions
    part = F.pmod(F.col(position), F.lit(n)).cast("int")
    start = F.element_at(
        F.array(*[F.lit(base.get(p, -1) + 1).cast("bigint") for p in range(n)]), part + 1
    )
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    envelopes = messages.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic.name).alias("topic"),
        part.alias("partition"),
        (start + F.floor(F.col(position) / n)).cast("bigint").alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelopes.write.mode("append").parquet(topic.path)
