"""Order lines from raw transactions, and basket quality checks.

``transaction_lines`` is the unnesting step every revenue report builds on:
one output row per basket item, the transaction's other columns kept. It
consumes ``product_metadata``, so its output cannot be unnested a second time
(which would square the lines of each basket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.baskets import basket_has_incomplete_item, basket_items, parse_basket

BASKET_COLUMN = "product_metadata"


def transaction_lines(transactions: DataFrame, basket_col: str = BASKET_COLUMN) -> DataFrame:
    """One row per basket item: the transaction's columns except the basket,
    then product_id int, quantity int, price double and revenue = price * quantity.

    Null, empty, malformed and ``[]`` baskets give no lines; ``[null]`` and
    ``[{}]`` give one line of nulls. Parsing happens once, inside ``inline``.
    """
    keep = [F.col(f"`{c}`") for c in transactions.columns if c != basket_col]
    items = transactions.select(*keep, F.inline(parse_basket(basket_col)))
    return items.select(
        *keep,
        F.col("product_id"),
        F.col("quantity"),
        F.col("item_price").alias("price"),
        (F.col("item_price") * F.col("quantity")).alias("revenue"),
    )


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables whose rows with equal keys are whole copies.

    Wide rows (a basket, a whole export row) are deduplicated on the key alone
    with a map-side partial step, so repeated rows are dropped before the
    shuffle where they share a partition.
    """
    return df.dropDuplicates([key])


def distinct_copies(df: DataFrame) -> DataFrame:
    """Drop whole-row copies of narrow rows with a hash aggregate on all columns.

    For tables whose rows with equal keys are whole copies, this equals
    ``distinct_rows`` on the key, and with a few short columns it plans as a
    partial and final hash aggregate rather than a sort.
    """
    return df.distinct()


def basket_quarantine_reason(basket_col: str = BASKET_COLUMN, parsed=None):
    """Column: why a basket is unusable ('missing', 'malformed', 'bad_item'), else null.

    ``[]`` is a usable empty basket.
    """
    raw = F.col(basket_col)
    parsed = parse_basket(basket_col) if parsed is None else parsed
    return (
        F.when(raw.isNull() | (F.regexp_replace(raw, r"\s", "") == ""), F.lit("missing"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(basket_has_incomplete_item(parsed), F.lit("bad_item"))
    )


def split_baskets(transactions: DataFrame, basket_col: str = BASKET_COLUMN):
    """Split transactions into (clean, quarantine).

    clean holds rows with usable baskets; quarantine holds the other rows with
    a ``reason`` column. Together they hold every input row exactly once.
    """
    tagged = (
        transactions.withColumn("_basket", parse_basket(basket_col))
        .withColumn("reason", basket_quarantine_reason(basket_col, F.col("_basket")))
        .drop("_basket")
    )
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantine


def write_basket_split(clean: DataFrame, quarantine: DataFrame, clean_path: str,
                       quarantine_path: str, mode: str = "overwrite") -> None:
    """Write the clean and quarantine tables as Parquet (every input row lands in one)."""
    clean.write.mode(mode).parquet(clean_path)
    quarantine.write.mode(mode).parquet(quarantine_path)


def basket_quarantine(transactions: DataFrame, key: str = "booking_id",
                      basket_col: str = BASKET_COLUMN) -> DataFrame:
    """One row per distinct key whose basket is bad: (key, reason)."""
    _, quarantine = split_baskets(transactions.select(key, basket_col), basket_col)
    return quarantine.select(key, "reason").dropDuplicates([key])


def basket_size_distribution(transactions: DataFrame, key: str = "booking_id",
                             basket_col: str = BASKET_COLUMN) -> DataFrame:
    """How many distinct bookings hold each number of items (0 for bad or empty)."""
    sized = transactions.select(key, basket_items(parse_basket(basket_col)).alias("items"))
    return (
        distinct_rows(sized, key)
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
