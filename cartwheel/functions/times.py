"""Reading instants from text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with an explicit zone: 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
# Zone-less 'YYYY-MM-DD HH:MM:SS', taken as UTC.
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Instants Spark can hold as event time: years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62135596800  # 0001-01-01T00:00:00Z
MAX_EPOCH_SECONDS = 253402300799  # 9999-12-31T23:59:59Z


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """Text to timestamp: ISO-8601 with Z or offset, or zone-less text as UTC.

    Anything else (dates alone, other layouts, impossible dates) gives null. The
    zone is always explicit before the cast, so the result does not depend on
    ``spark.sql.session.timeZone``.
    """
    c = _col(c)
    offset_fixed = F.regexp_replace(c, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return (
        F.when(c.rlike(ISO_INSTANT), offset_fixed.try_cast("timestamp"))
        .when(c.rlike(PLAIN_UTC), F.concat(c, F.lit("Z")).try_cast("timestamp"))
    )


def seconds_to_instant(seconds) -> Column:
    """Epoch seconds to timestamp; null outside years 1 to 9999 instead of failing."""
    s = _col(seconds)
    return F.when(
        s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s)
    )


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding ``ts``, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(utc_date(ts), "month")
