"""Property tests: many generated values checked in one Spark job per example."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions.lenient import lenient_number
from cartwheel.functions.payload import numeric_sum, parse_payload
from cartwheel.operators import baskets, revenue
from cartwheel.operators.backfill import encode_message
from cartwheel.sources import tables

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow, HealthCheck.data_too_large])
PY_NUMBER = re.compile(r"^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$", re.ASCII | re.I)

number_like = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10**30, max_value=10**30).map(str),
    st.sampled_from(["1d", "2f", "0x1p3", "1_000", " 7 ", ".5", "5.", "-inf", "+Infinity",
                     "NaN", "-nan", "1e3", "1E-2", "e5", ".", "", "--1", "1e", "١٢"]),
    st.text(max_size=6),
)


def python_number(text):
    """Python's float on the texts the reader accepts (the pattern excludes '1_000' etc.)."""
    return float(text) if PY_NUMBER.match(text) else None


@SETTINGS
@given(st.lists(number_like, min_size=1, max_size=300))
def test_lenient_number_agrees_with_python_float(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["n"] for r in df.select(lenient_number("v").alias("n")).collect()]
    for text, value in zip(texts, got):
        want = python_number(text)
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, text


cell = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@SETTINGS
@given(st.lists(st.tuples(cell, st.one_of(st.none(), cell), st.integers(0, 2**40)),
                min_size=1, max_size=100))
def test_encoded_messages_parse_back(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, ts bigint")
    encoded = df.select(encode_message(["a", "b"]).alias("value"))
    back = encoded.select(parse_payload("value").alias("m")).select(
        F.col("m")["a"].alias("a"), F.col("m")["b"].alias("b"), F.col("m")["ts"].alias("ts"))
    got = sorted((r["a"], r["b"], r["ts"]) for r in back.collect())
    want = sorted((a, b if b is not None else "", str(ts)) for a, b, ts in rows)
    assert got == want
    for r in encoded.collect():
        json.loads(r["value"])


csv_cell = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=20)


@SETTINGS
@given(st.lists(st.tuples(csv_cell, st.one_of(st.none(), csv_cell)), min_size=1, max_size=60))
def test_csv_round_trip(spark, rows):
    import tempfile
    df = spark.createDataFrame(rows, "a string, b string")
    path = tempfile.mkdtemp(prefix="cartwheel-prop-") + "/t.csv"
    tables.write_csv(df, path)
    back = tables.csv_scan(spark, path)
    counts = tables.round_trip_counts("t", df, back).first()
    assert counts["rows_written"] == counts["rows_read"] == counts["rows_equal"] == len(rows)


item = st.fixed_dictionaries({
    "product_id": st.integers(1, 6),
    "quantity": st.integers(-2, 5),
    "item_price": st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2)),
})


@SETTINGS
@given(st.lists(st.lists(item, max_size=6), min_size=1, max_size=40))
def test_line_counts_and_totals_add_up(spark, baskets_list):
    tx = spark.createDataFrame(
        [(f"b{i}", json.dumps(b)) for i, b in enumerate(baskets_list)],
        "booking_id string, product_metadata string")
    lines = baskets.transaction_lines(tx)
    assert lines.count() == sum(len(b) for b in baskets_list)
    product = spark.createDataFrame([(str(i), str(i % 3)) for i in range(1, 7)],
                                    "id string, category_id string")
    category = spark.createDataFrame([(str(c), f"L{c}", "x") for c in range(3)],
                                     "category_id string, cat_level1 string, cat_level2 string")
    totals = revenue.category_revenue(product, category, tx).agg(F.sum("total_revenue")).first()[0]
    line_total = lines.agg(F.sum("revenue")).first()[0]
    if line_total is None:
        assert totals is None
    else:
        assert math.isclose(totals, line_total, rel_tol=1e-9, abs_tol=1e-6)


@SETTINGS
@given(st.lists(st.dictionaries(st.sampled_from(["a", "b", "c", "ts"]), number_like, max_size=4),
                min_size=1, max_size=80))
def test_numeric_sum_matches_python(spark, payloads):
    texts = [json.dumps(p) for p in payloads]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["s"] for r in df.select(numeric_sum(parse_payload("v")).alias("s")).collect()]
    for p, s in zip(payloads, got):
        values = [python_number(v) for v in p.values()]
        want = 0.0
        for v in values:
            if v is not None:
                want += v
        if math.isnan(want):
            assert math.isnan(s)
        else:
            assert s == want or math.isclose(s, want, rel_tol=1e-12)
