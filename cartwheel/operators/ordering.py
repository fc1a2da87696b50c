"""Dense global positions over a sort order, computed without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. Instead the
rows are range-partitioned and sorted on the order, materialised once through a
reliable checkpoint (so both passes below see the same partitions), each
partition's row count is taken (one small row per partition reaches the
driver), and a row's position is its partition's offset plus its index inside
the partition. Rows tied on the whole order take adjacent positions in an
unspecified order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (bigint, dense)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = dict(
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select("_part", "n").collect()
    )
    width = max(counts) + 1 if counts else 1
    sizes = [counts.get(i, 0) for i in range(width)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    inside = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.withColumn(name, offset_of + inside).drop("_part", "_mid")


def with_running_sum(df: DataFrame, order: Column, value: str, name: str = "running",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one.

    A distributed prefix sum: rows are range-partitioned on ``order``, each
    partition's total is taken (one small row per partition reaches the
    driver), and a row's running sum is the total of the partitions before it
    plus its running sum inside its own partition. ``order`` must be unique.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(n, order).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    totals = dict(
        tagged.groupBy("_part").agg(F.sum(value).alias("s")).select("_part", "s").collect()
    )
    width = max(totals) + 1 if totals else 1
    sums = [float(totals.get(i) or 0.0) for i in range(width)]
    offsets = [0.0] + list(accumulate(sums))[:-1]
    offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_part") + 1)
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return tagged.withColumn(name, offset_of + F.sum(value).over(inside)).drop("_part")
