"""Keep the top-categories ranking current as transaction files arrive in a folder.

Transactions stream from files. Revenue per product is streaming state,
checkpointed with the set of files already read, so after a restart no file
counts twice and none is skipped. Each micro-batch joins these totals, one row
per product, to the static product and category tables and writes the complete
ranking's first ``top_n`` rows to ``<output>/batch_id=N``; the newest batch
holds the current ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartwheel.operators.baskets import BASKET_COLUMN, transaction_lines
from cartwheel.operators.catalogue import product_dimension
from cartwheel.operators.revenue import LABELS, ranking_order, revenue_per_product


def label_revenue(per_product: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue per label pair from revenue per product."""
    joined = per_product.join(product_dimension(product, category), "product_id", "left")
    return joined.groupBy(*LABELS).agg(F.sum("revenue").alias("total_revenue"))


def start_top_categories(spark: SparkSession, transactions_path: str, schema: StructType,
                         product: DataFrame, category: DataFrame, output_path: str,
                         checkpoint_path: str, top_n: int = 10, fmt: str = "parquet",
                         files_per_trigger: int | None = None, glob: str | None = None,
                         trigger: str | None = None) -> StreamingQuery:
    """Start the ranking stream over transaction files of ``fmt`` in ``transactions_path``.

    ``glob`` keeps only file names matching it, for folders holding other files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = revenue_per_product(transaction_lines(reader.load(transactions_path).select(BASKET_COLUMN)))

    def write_ranking(batch: DataFrame, batch_id: int) -> None:
        top = label_revenue(batch, product, category).orderBy(*ranking_order()).limit(top_n)
        top.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_ranking)
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def rankings(spark: SparkSession, output_path: str) -> DataFrame:
    """Every ranking written so far, with its batch_id."""
    return spark.read.parquet(output_path)


def current_ranking(spark: SparkSession, output_path: str) -> DataFrame:
    """The ranking written by the newest micro-batch, in ranking order."""
    written = rankings(spark, output_path)
    newest = written.agg(F.max("batch_id")).first()[0]
    return (
        written.filter(F.col("batch_id") == newest)
        .select(*LABELS, "total_revenue")
        .orderBy(*ranking_order())
    )
