"""Lenient readers, instants, payload parsing, numeric sums and stamping."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.baskets import parse_basket
from cartwheel.functions.lenient import lenient_decimal, lenient_int, lenient_long, lenient_number
from cartwheel.functions.payload import (
    message_text,
    numeric_sum,
    parse_payload,
    payload_event_time,
    payload_seconds,
)
from cartwheel.functions.times import parse_instant, utc_date, utc_hour
from cartwheel.operators.backfill import stamp_seconds
from cartwheel.operators.scoring import threshold_scorer


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, want",
    [("7", 7), ("007", 7), (" 123 ", 123), ("+5", 5), ("-3", -3), ("17.9", 17), ("5.", 5),
     ("SKU-123", None), ("1e3", None), (".5", None), ("", None), (None, None),
     ("99999999999", None)],
)
def test_lenient_int(spark, text, want):
    assert one(spark, lenient_int("v"), text) == want


def test_lenient_long_keeps_64_bits(spark):
    assert one(spark, lenient_long("v"), "99999999999") == 99999999999


@pytest.mark.parametrize("text, want", [("12.50", 12.5), (" 3 ", 3.0), ("1e2", 100.0),
                                        ("n/a", None), ("1d", None), ("inf", None)])
def test_lenient_decimal(spark, text, want):
    assert one(spark, lenient_decimal("v"), text) == want


@pytest.mark.parametrize(
    "text, want",
    [(" 1 ", 1.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("inf", math.inf),
     ("-Infinity", -math.inf), ("NaN", "nan"), ("-nan", "nan"), ("1d", None), ("1f", None),
     ("0x1p3", None), ("1_000", None), ("true", None), (None, None)],
)
def test_lenient_number(spark, text, want):
    got = one(spark, lenient_number("v"), text)
    if want == "nan":
        assert math.isnan(got)
    else:
        assert got == want


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_instants_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2025-03-01T23:30:00.5Z",), ("2025-03-01 23:30:00",), ("2025-03-02T06:30:00+07:00",),
             ("2025-03-02T06:30:00+0700",), ("2025-03-01",), ("2025-02-30T00:00:00Z",), (None,)],
            "v string",
        )
        got = [
            (r["s"], r["d"], r["h"])
            for r in df.select(
                F.unix_micros(parse_instant("v")).alias("s"),
                F.date_format(utc_date(parse_instant("v")), "yyyy-MM-dd").alias("d"),
                F.unix_seconds(utc_hour(parse_instant("v"))).alias("h"),
            ).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = 1740871800 * 1_000_000
    assert got[0] == (base + 500_000, "2025-03-01", 1740870000)
    assert got[1] == (base, "2025-03-01", 1740870000)
    assert got[2] == (base, "2025-03-01", 1740870000)
    assert got[3] == (base, "2025-03-01", 1740870000)
    assert got[4:] == [(None, None, None)] * 3


# Made-up message payloads for the test, several deliberately malformed.
MESSAGES = [
    ('{"ts":1700000000,"page":"home"}', 1700000000, 1700000000.0, 1),
    ('{"a":"0.5","b":"0.5"}', None, 1.0, 0),
    ('{"a":"0.5","b":"0.75","c":"x","d":null}', None, 1.25, 1),
    ('{"a":"nan","b":"5"}', None, "nan", 0),
    ('{"a":"inf"}', None, math.inf, 1),
    ('{"a":"1d","b":"2f"}', None, 0.0, 0),
    ('{"ts":"17.9"}', 17, 17.9, 1),
    ('{"ts":"soon"}', None, 0.0, 0),
    ('{"o":{"k":9},"t":true}', None, 0.0, 0),
    ("{}", None, 0.0, 0),
    ("oops", None, None, 0),
    ('{"a":"5","a":"x"}', None, 0.0, 0),
    ('{"a":"x","a":"5"}', None, 5.0, 1),
    ("[1, 2]", None, None, 0),
]


@pytest.mark.parametrize("payload, epoch, total, prediction", MESSAGES)
def test_message_scoring(spark, payload, epoch, total, prediction):
    df = spark.createDataFrame([(payload,)], "value string").withColumn("json", parse_payload("value"))
    scored = threshold_scorer(1.0)(df).select(
        payload_seconds("json").alias("epoch"), numeric_sum("json").alias("s"), "prediction"
    ).first()
    assert scored["epoch"] == epoch
    if total == "nan":
        assert math.isnan(scored["s"])
    else:
        assert scored["s"] == total
    assert scored["prediction"] == prediction


def test_threshold_below_empty_payload(spark):
    df = spark.createDataFrame([("{}",), ("oops",)], "value string").withColumn(
        "json", parse_payload("value"))
    got = [r["prediction"] for r in threshold_scorer(-1.0)(df).collect()]
    assert got == [1, 0]


@pytest.mark.parametrize("bad", ["1.0", None, True, float("nan")])
def test_threshold_must_be_a_number(bad):
    with pytest.raises((TypeError, ValueError)):
        threshold_scorer(bad)


def test_event_time_range(spark):
    df = spark.createDataFrame(
        [('{"ts": 1741234567}',), ('{"ts": 1741234567000}',), ('{"ts": "99999999999999"}',),
         ('{"ts": " 1741234567.9 "}',), ('{"ts": 1741234567, "ts": 5}',)],
        "value string",
    ).select(F.unix_seconds(payload_event_time(parse_payload("value"))).alias("s"))
    assert [r["s"] for r in df.collect()] == [1741234567, None, None, 1741234567, 1741234567]


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b'{"a": "x\xffy"}'),)], "value binary")
    text = df.select(message_text("value").alias("t")).first()["t"]
    assert text == '{"a": "x�y"}'


def test_stamping(spark):
    df = spark.range(10).select(stamp_seconds(F.col("id"), 1000, 7, 3).alias("ts"))
    assert [r["ts"] for r in df.orderBy("ts").collect()] == [
        1000, 1000, 1001, 1001, 1002, 1002, 1003, 1003, 1003, 1004]


def test_stamping_rejects_zero_pause():
    with pytest.raises(ValueError):
        stamp_seconds("p", 0, 10, 0)


def test_payload_is_exactly_one_json_object(spark):
    # Invented message texts, most of them broken on purpose.
    bad = ["{'a':1}", '{"a":1} junk', '{"a":NaN}', '{"a":1},{"b":2}', "[1]", "", None]
    good = ['{"a":1}', ' {"a":1, "a":2} ', "{}", '{"a":{"b":[1]}}']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string")
    read = [r[0] for r in rows.select(parse_payload("t").isNotNull()).collect()]
    assert read == [False] * len(bad) + [True] * len(good)


def test_basket_with_trailing_text_or_nan_price(spark):
    # Invented baskets, broken on purpose.
    rows = spark.createDataFrame(
        [("[{'product_id':1,'quantity':1,'item_price':\"NaN\"}]",), ("[{'product_id':1}] junk",)], "t string")
    nan, junk = [r[0] for r in rows.select(parse_basket("t")).collect()]
    assert nan[0]["item_price"] is None and junk is None
