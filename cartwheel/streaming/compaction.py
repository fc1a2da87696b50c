"""Compaction of a scoring log: many small files of a stream become few per day.

The stream goes on writing its own log, which compaction never changes. Each run
takes the files that the stream has committed since the last one and writes
their rows to a folder of its own, by day. A record of those files, written
last, makes the run count. A run that fails before leaves no record, and the
next one writes the same folder anew, so no row is lost or doubled.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.times import utc_date

RECORD = "run int, file string"


def compaction_record(spark: SparkSession, compacted_path: str) -> DataFrame:
    """(run, file): the log files that each finished run took in."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{compacted_path}/record")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(f"{compacted_path}/record")


def compact_log(spark: SparkSession, log_path: str, compacted_path: str) -> int:
    """Take in what the log at ``log_path`` has gained since the last run; returns the number of files.

    One run at a time. The log is read through the stream's own commit log, so
    files of unfinished batches never count. Rows keep all columns and gain
    ``day``, the UTC date of ``timestamp``.
    """
    try:
        log, root = spark.read.parquet(log_path), compacted_path.rstrip("/")
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0  # the stream has not committed anything yet
    done = compaction_record(spark, root)
    known = {r["file"] for r in done.select("file").collect()}
    new = sorted(set(log.inputFiles()) - known)
    if new:
        run = (done.agg(F.max("run")).first()[0] or 0) + 1
        rows = spark.read.schema(log.schema).parquet(*map(unquote, new)).withColumn("day", utc_date("timestamp"))
        # A day's rows go to one file, or to several if they are many.
        rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{root}/rows/run={run}")
        record = spark.createDataFrame([(run, f) for f in new], RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{root}/record")
    return len(new)


def read_compacted(spark: SparkSession, compacted_path: str) -> DataFrame:
    """The rows of all finished runs; a filter on ``day`` reads only its files."""
    root = compacted_path.rstrip("/")
    runs = [r["run"] for r in compaction_record(spark, root).select("run").distinct().collect()]
    return spark.read.parquet(f"{root}/rows").filter(F.col("run").isin(runs)).drop("run")
