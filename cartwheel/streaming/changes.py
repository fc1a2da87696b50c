"""Results of running streams, kept as the rows each micro-batch changed.

A stream in update mode gives the rows whose values changed. They are written to
one folder per batch, which a batch replayed after a restart overwrites, so
nothing counts twice. The current row of a key is that of the latest batch that
wrote it. From time to time the current rows are written as a snapshot, and
readers start from the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_changes(changed: DataFrame, keys: list[str], output_path: str, checkpoint_path: str, trigger: str | None = None,
                  snapshot_every: int = 50) -> StreamingQuery:
    """Start writing the changes of a streaming aggregate with one row per ``keys``."""
    root = output_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        if batch_id and batch_id % snapshot_every == 0:
            now = current_rows(batch.sparkSession, root, keys, batch_id)
            now.write.mode("overwrite").parquet(f"{root}/snapshots/batch={batch_id}")

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def newest_snapshot(spark: SparkSession, root: str, upto: int) -> int | None:
    """The latest batch before ``upto`` whose snapshot was written to its end."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/snapshots/batch=*/_SUCCESS")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    batches = [int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found or []]
    return max((b for b in batches if b < upto), default=None)


def current_rows(spark: SparkSession, output_path: str, keys: list[str], upto: int = 1 << 62) -> DataFrame:
    """The latest row of every key, as of batch ``upto``."""
    root = output_path.rstrip("/")
    rows = spark.read.parquet(f"{root}/changes").filter(F.col("batch") <= upto)
    start = newest_snapshot(spark, root, upto)
    if start is not None:
        rows = rows.filter(F.col("batch") > start).unionByName(
            spark.read.parquet(f"{root}/snapshots/batch={start}").withColumn("batch", F.lit(start)))
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("now"))
    return latest.select(*keys, "now.*")
