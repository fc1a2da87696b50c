"""Label normalisation for grouping free-text columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lower_trim(c) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(strip(c))


def upper_trim(c) -> Column:
    """Trimmed and upper-cased; null stays null."""
    return F.upper(strip(c))


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form, one Arrow batch at a time (Spark has no built-in for it)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


# Declared so, a filter on its result stays above it, and it runs once for each row of its own table.
nfc = nfc.asNondeterministic()


def normalise_phrase(c) -> Column:
    """Unicode NFC, lower case, trimmed, each run of white space made one space.

    NFC runs in an Arrow-batched pandas UDF; the rest stays in the JVM.
    """
    return F.regexp_replace(strip(F.lower(nfc(_col(c)))), r"\s+", " ")
