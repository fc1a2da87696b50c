"""Readers and writers for the shop's tables.

Two CSV dialects are supported:

* ``csv_scan``: the shop's exported tables. Header names the columns, every
  cell is text (no type inference), a doubled quote inside a quoted cell is one
  literal quote so JSON baskets stay in one cell, and an empty cell is null.
  Records do not span lines, so large files split across tasks.
* ``click_csv_scan``: a click log exported as UTF-8 CSV with any header. Quoted
  cells may hold line breaks, and empty cells read as empty text. Multi-line
  records make a file unsplittable, so this reader scales with the number of
  files rather than their size: export a large log as a folder of files
  (``write_csv`` with ``rows_per_file``).

``read_table`` reads a table stored as Parquet (or CSV) under a folder by name.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHOP_TABLES = ("category", "customer", "product", "transactions")


def _join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.<fmt>``)."""
    path = _join(folder, f"{name}.{fmt}")
    if fmt == "csv":
        return csv_scan(spark, path)
    return spark.read.format(fmt).load(path)


def stored_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """A pattern for table ``name``, stored as one file or as a folder of files.

    Streams read a folder by its path, but a single file only by a pattern.
    """
    return _join(folder, f"{name}.{fmt[:-1]}[{fmt[-1]}]")


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV as all-text columns; doubled quotes are literal quotes."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def click_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headered UTF-8 click log; quoted line breaks kept, empty cells as ''."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def load_tables(spark: SparkSession, folder: str, names=SHOP_TABLES) -> dict:
    """Load headered CSV tables ``<folder>/<name>.csv``; a missing one maps to None.

    Absence is detected through Spark's file system, so the folder may live on
    any storage Spark can read. Each missing file gives one warning.
    """
    tables: dict = {}
    for name in names:
        path = _join(folder, f"{name}.csv")
        try:
            df = csv_scan(spark, path)
            df.schema  # resolve the header now so a missing path fails here
        except AnalysisException as err:
            if not _is_missing(err):
                raise
            warnings.warn(f"table {name!r} not found at {path}; it is skipped", stacklevel=2)
            df = None
        tables[name] = df
    return tables


def table_inventory(spark: SparkSession, tables: dict) -> DataFrame:
    """One row per expected table: table_name, present, rows (null when absent).

    Row counts are computed by Spark; the counts of present tables are unioned,
    so the driver handles only one row per table.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("bigint").alias("rows"),
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int | None = None) -> None:
    """Write headered UTF-8 CSV readable by ``csv_scan``, as a folder of files.

    Cells holding a comma, quote, line break or leading/trailing space are
    quoted, with inner quotes doubled. Null cells are written empty. With
    ``rows_per_file`` no file holds more rows, so that tasks can share the
    reading of records that span lines.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.csv(path)


def round_trip_counts(table_name: str, written: DataFrame, read_back: DataFrame) -> DataFrame:
    """(table_name, rows_written, rows_read, rows_equal) for a table written and read back.

    rows_equal counts read rows matching a written row cell for cell, with
    multiplicity; empty text and null count as equal. Both sides are first
    counted per distinct row, so repeated rows cost one row each in the join.
    """
    cols = written.columns

    def per_row(df: DataFrame, name: str) -> DataFrame:
        cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(f"c{i}")
                 for i, c in enumerate(cols)]
        return df.select(*cells).groupBy(*[f"c{i}" for i in range(len(cols))]).agg(
            F.count(F.lit(1)).alias(name)
        )

    keys = [f"c{i}" for i in range(len(cols))]
    matched = per_row(written, "w").join(per_row(read_back, "r"), keys)
    equal = matched.agg(F.coalesce(F.sum(F.least("w", "r")), F.lit(0)).alias("rows_equal"))
    n_written = written.agg(F.count(F.lit(1)).alias("rows_written"))
    n_read = read_back.agg(F.count(F.lit(1)).alias("rows_read"))
    return (
        n_written.unionByName(n_read, allowMissingColumns=True)
        .unionByName(equal, allowMissingColumns=True)
        .agg(
            F.max("rows_written").alias("rows_written"),
            F.max("rows_read").alias("rows_read"),
            F.max("rows_equal").alias("rows_equal"),
        )
        .select(F.lit(table_name).alias("table_name"), "rows_written", "rows_read",
                "rows_equal")
    )


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a batch input that arrives in fewer splits than the cluster has cores.

    Large inputs already arrive in many splits and are returned unchanged, so
    no shuffle is added; a small or unsplittable file is round-robin
    repartitioned so that per-row parsing runs on every core. Streams are
    returned unchanged.
    """
    if df.isStreaming:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_fact(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a fact table (baskets, clicks, messages) spread over the cluster's cores."""
    return spread(read_table(spark, folder, name, fmt))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result (a deduplicated log, a clean or quarantine table) as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
