"""Lenient text-to-number readers that never raise, even with ANSI mode on.

Shop exports keep every cell as text. A plain ``cast`` raises on the first bad
cell under ANSI mode, and ``try_cast`` accepts forms the data must not match
(Java suffixes such as ``1d``, hex floats). These helpers validate the text with
a pattern first and cast only what passes, so one bad cell yields null instead
of stopping a job or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding white space and sign, digits, and an
# optional fraction that is dropped ('17.9' reads as 17, '007' as 7).
INTEGER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Decimal text: optional sign, digits with an optional fraction or a point and
# digits, and an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Numeric payload values for scoring: decimal text as above, or inf, infinity
# or nan in any case, each with an optional sign (group 1) before the body (group 2).
NUMBER_TEXT = r"(?i)^\s*([+-]?)((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c) -> Column:
    """Read integer text as bigint; anything else, or overflow, gives null.

    A non-matching text extracts as '' and '' casts to null, so one pattern
    evaluation per value suffices.
    """
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("bigint")


def lenient_int(c) -> Column:
    """Read integer text as a 32-bit int; out of range gives null."""
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("int")


def lenient_decimal(c) -> Column:
    """Read decimal text (no inf/nan) as double; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def lenient_number(c) -> Column:
    """Read decimal text, or inf/infinity/nan with optional sign, as double.

    Values such as '1d', '1_000', '0x1p3', nested JSON, booleans and nulls give
    null. Signed infinities keep their sign; any nan gives NaN. One pattern
    match per value: text that matches is a valid Java number as it stands.
    """
    c = _col(c)
    body = F.lower(F.regexp_extract(c, NUMBER_TEXT, 2))
    return (
        F.when(body == "", F.lit(None).cast("double"))
        .when(body == "nan", F.lit(float("nan")))
        .when(body.startswith("inf"),
              F.when(F.ltrim(c).startswith("-"), F.lit(float("-inf")))
              .otherwise(F.lit(float("inf"))))
        .otherwise(c.try_cast("double"))
    )
