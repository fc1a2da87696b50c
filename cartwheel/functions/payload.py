"""Click-message expressions: decode, parse the JSON payload, event time, numeric sum.

A message value is UTF-8 JSON bytes. Its payload is read into a
``map<string,string>``: strings stay as written, numbers, booleans and nested
values become compact JSON text, JSON null stays null. Anything that is not a
JSON object (truncated text, an array, plain text) gives a null map; the row is
kept. A key may occur twice in one object; ``first_value`` returns its first
value, and the numeric sum counts only its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.lenient import lenient_long, lenient_number
from cartwheel.functions.times import seconds_to_instant
from cartwheel.functions.whole_json import whole_object


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value) -> Column:
    """Binary value to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_payload(text) -> Column:
    """JSON object text to ``map<string,string>``; null when it is not exactly one object.

    Single quotes and NaN are not JSON.
    """
    # The reader drops the sign of -0, so that number is handed over as text.
    parts = F.regexp_extract_all(_col(text), F.lit(r'"(?:[^"\\]|\\.)*"|[^"]+|"'), F.lit(0))
    signed = F.transform(parts, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, r"-0(?=\s*[,}])", '"-0"')))
    text = F.when(_col(text).rlike(r"-0\s*[,}]"), F.array_join(signed, "")).otherwise(_col(text))
    return whole_object(text, "string", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def first_value(payload, key: str) -> Column:
    """The first value of ``key`` in the payload; null when absent or no payload."""
    return F.try_element_at(_col(payload), F.lit(key))


def payload_seconds(payload, key: str = "ts") -> Column:
    """The first ``ts`` value read as whole epoch seconds ('17.9' gives 17)."""
    return lenient_long(first_value(payload, key))


def payload_event_time(payload, key: str = "ts") -> Column:
    """Event time from the payload's epoch seconds; null outside years 1 to 9999."""
    return seconds_to_instant(payload_seconds(payload, key))


def last_entries(payload) -> Column:
    """Map entries with only the last occurrence of each repeated key kept.

    Payloads without a repeated key (nearly all) skip the pairwise scan.
    """
    m = _col(payload)
    entries = F.map_entries(m)
    deduped = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries) - i - 1),
            lambda later: later["key"] == e["key"],
        ),
    )
    repeated = F.size(F.array_distinct(F.map_keys(m))) < F.size(entries)
    return F.when(repeated, deduped).otherwise(entries)


def _fold(payload, exclude_keys, zero, step) -> Column:
    entries = last_entries(payload)
    excluded = F.array(*[F.lit(k) for k in exclude_keys]) if exclude_keys else None

    def add(acc, e):
        value = lenient_number(e["value"])
        if excluded is not None:
            value = F.when(~F.array_contains(excluded, e["key"]), value)
        return step(acc, value)

    return F.aggregate(entries, zero, add)


def numeric_sum(payload, exclude_keys=()) -> Column:
    """Sum of the payload values that read as numbers; 0.0 for none, null without payload.

    Numbers are decimal text with optional exponent, or inf/infinity/nan in any
    case. Other values (nulls, '1d', '1_000', hex, nested objects) are skipped.
    For a repeated key only the last value counts. The sum may be NaN or
    infinite. One fold over the entries, inside the JVM.
    """
    return _fold(payload, tuple(exclude_keys), F.lit(0.0),
                 lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def numeric_count(payload, exclude_keys=()) -> Column:
    """Number of values ``numeric_sum`` adds; null without payload."""
    return _fold(payload, tuple(exclude_keys), F.lit(0),
                 lambda acc, v: acc + F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)))
