"""A stored table of orders that grows with overlapping exports.

Exports of the shop repeat what earlier ones held. A booking never changes once
it is recorded, so merging an export means appending the bookings that the table
lacks. Only the days that gain a booking get new files. All others stay as they
are, and an export merged again, after a failure or by mistake, adds nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.times import parse_instant, utc_date
from cartwheel.operators.revenue import booking_totals
from cartwheel.session import materialize

ORDERS = "booking_id string, customer_id string, lines bigint, units bigint, revenue double, order_day date"


def order_rows(transactions: DataFrame) -> DataFrame:
    """One row per booking: customer, UTC day (null if unreadable), lines, units and revenue."""
    dated = transactions.withColumn("order_day", utc_date(parse_instant("created_at")))
    return booking_totals(dated, ("customer_id", "order_day")).select(
        "booking_id", "customer_id", F.col("items").cast("bigint").alias("lines"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "order_day")


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored orders; empty before the first load."""
    try:
        return spark.read.schema(ORDERS).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ORDERS)


def merge_orders(transactions: DataFrame, path: str) -> int:
    """Append the bookings of an export that the orders table at ``path`` lacks; returns how many.

    The table is partitioned by ``order_day``. Only days that the export names
    are read, and only those that gain a booking are written. One load runs at
    a time.
    """
    spark = transactions.sparkSession
    load = materialize(order_rows(transactions))
    days = [r[0] for r in load.select("order_day").distinct().collect()]
    touched = F.col("order_day").isin([d for d in days if d]) | (F.col("order_day").isNull() & F.lit(None in days))
    known = read_orders(spark, path).filter(touched).select("booking_id")
    new = materialize(load.join(known, "booking_id", "left_anti"))
    added = new.count()
    if added:
        # A day's rows go to one task, or to several if they are many.
        new.hint("rebalance", "order_day").write.mode("append").partitionBy("order_day").parquet(path)
    return added
