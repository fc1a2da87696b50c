"""Message operators against a plain-Python reading of the same envelopes."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import messages
from cartwheel.streaming import dedup

INT_TEXT = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$")
NUMBER_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
SPECIAL = re.compile(r"(?i)^\s*[+-]?(inf|infinity|nan)\s*$")
EPOCH = dt.datetime(1970, 1, 1)


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def payload(value: bytes):
    """Key/value text pairs in order, or None when the value is not one JSON object."""
    try:
        pairs = json.loads(value.decode("utf-8", "replace"), object_pairs_hook=list)
    except ValueError:
        return None
    return [(k, as_text(v)) for k, v in pairs] if isinstance(pairs, list) and (
        not pairs or isinstance(pairs[0], tuple)) else None


def first(pairs, key):
    for k, v in pairs or ():
        if k == key:
            return v
    return None


def seconds(pairs):
    v = first(pairs, "ts")
    m = INT_TEXT.match(v) if isinstance(v, str) else None
    n = int(m.group(1)) if m else None
    return n if n is not None and -(2**63) <= n < 2**63 else None


def number(v):
    if not isinstance(v, str):
        return None
    if SPECIAL.match(v):
        return float(v.strip())
    return float(v) if NUMBER_TEXT.match(v) else None


def numeric(pairs, exclude=()):
    last = {}
    for k, v in pairs:
        last.pop(k, None)
        last[k] = v
    values = [number(v) for k, v in last.items() if k not in exclude]
    values = [v for v in values if v is not None]
    total = 0.0
    for v in values:
        total += v
    return total, len(values)


@pytest.fixture(scope="module")
def envelopes(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))


@pytest.fixture(scope="module")
def local(envelopes):
    return [r.asDict() for r in envelopes.collect()]


def test_decode_fields(envelopes, local):
    got = {(r["partition"], r["offset"]): r for r in messages.decode_messages(envelopes).collect()}
    assert len(got) == len(local)
    for m in local:
        pairs = payload(bytes(m["value"]))
        row = got[(m["partition"], m["offset"])]
        ts = seconds(pairs)
        assert row["ts"] == ts
        if ts is not None and -62135596800 <= ts <= 253402300799:
            assert row["event_time"] == EPOCH + dt.timedelta(seconds=ts)
        else:
            assert row["event_time"] is None
        assert row["event_name"] == first(pairs, "event_name")
        assert row["session_id"] == first(pairs, "session_id")


def test_numeric_sums(envelopes, local):
    got = {(r["partition"], r["offset"]): r
           for r in messages.payload_numeric_sums(envelopes, ("ts",)).collect()}
    for m in local:
        pairs = payload(bytes(m["value"]))
        row = got[(m["partition"], m["offset"])]
        if pairs is None:
            assert row["numeric_sum"] is None and row["numeric_values"] is None
            continue
        total, count = numeric(pairs, ("ts",))
        assert row["numeric_values"] == count
        assert (math.isnan(total) and math.isnan(row["numeric_sum"])) or math.isclose(
            row["numeric_sum"], total, rel_tol=1e-12, abs_tol=1e-9) or total == row["numeric_sum"]


def test_prediction_rate(envelopes, local):
    want = defaultdict(lambda: [0, 0])
    for m in local:
        pairs = payload(bytes(m["value"]))
        hour = m["timestamp"].replace(minute=0, second=0, microsecond=0)
        want[hour][0] += 1
        if pairs is not None:
            s, _ = numeric(pairs)
            want[hour][1] += int(not math.isnan(s) and s > 1.0)
    got = {r["hour"]: (r["messages"], r["positives"])
           for r in messages.prediction_rate_hourly(envelopes).collect()}
    assert got == {h: tuple(v) for h, v in want.items()}


def test_key_inventory(envelopes, local):
    carried, non_null = Counter(), Counter()
    for m in local:
        pairs = payload(bytes(m["value"]))
        for k in dict.fromkeys(k for k, _ in pairs or ()):
            carried[k] += 1
            non_null[k] += first(pairs, k) is not None
    got = {r["key_name"]: (r["messages"], r["non_null"])
           for r in messages.message_key_inventory(envelopes).collect()}
    assert got == {k: (carried[k], non_null[k]) for k in carried}


def test_partition_summary(envelopes, local):
    per = defaultdict(list)
    for m in local:
        per[(m["topic"], m["partition"])].append(m)
    got = {(r["topic"], r["partition"]): r
           for r in messages.topic_partition_summary(envelopes).collect()}
    assert set(got) == set(per)
    for key, ms in per.items():
        r = got[key]
        offsets = [m["offset"] for m in ms]
        assert r["messages"] == len(ms)
        assert (r["first_offset"], r["last_offset"]) == (min(offsets), max(offsets))
        assert r["missing_offsets"] == max(offsets) - min(offsets) + 1 - len(ms)
        assert r["bad_messages"] == sum(payload(bytes(m["value"])) is None for m in ms)


def test_late_messages(envelopes, local):
    want = set()
    for m in local:
        ts = seconds(payload(bytes(m["value"])))
        if ts is None or not -62135596800 <= ts <= 253402300799:
            continue
        lag = (m["timestamp"] - (EPOCH + dt.timedelta(seconds=ts))).total_seconds()
        if lag > 3600:
            want.add((m["partition"], m["offset"]))
    got = {(r["partition"], r["offset"]) for r in messages.late_message_report(envelopes).collect()}
    assert got == want


def test_sample_table_first_messages(envelopes, local):
    first100 = sorted(local, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))[:100]
    table = messages.topic_sample_table(envelopes, 100)
    assert table.columns == ["partition", "offset", "timestamp", "event_id", "event_metadata",
                             "event_name", "event_time", "session_id", "traffic_source", "ts"]
    got = {(r["partition"], r["offset"]): r for r in table.collect()}
    assert set(got) == {(m["partition"], m["offset"]) for m in first100}
    for m in first100:
        pairs = payload(bytes(m["value"]))
        assert got[(m["partition"], m["offset"])]["event_name"] == first(pairs, "event_name")
        assert got[(m["partition"], m["offset"])]["ts"] == first(pairs, "ts")


def test_widen_discovers_sorted_keys(spark):
    df = spark.createDataFrame(
        [(0, 0, dt.datetime(2025, 3, 1), bytearray(b'{"b": 1, "a": "x"}')),
         (0, 1, dt.datetime(2025, 3, 1), bytearray(b"oops"))],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    wide = messages.widen_messages(df)
    assert wide.columns == ["partition", "offset", "timestamp", "a", "b"]
    assert [(r["a"], r["b"]) for r in wide.orderBy("offset").collect()] == [("x", "1"), (None, None)]


def test_redelivered_counts_identical_bytes(envelopes, local):
    counts = Counter(bytes(m["value"]) for m in local)
    got = {bytes(r["value"]): r["copies"] for r in messages.redelivered_messages(envelopes).collect()}
    assert got == {v: c for v, c in counts.items() if c >= 2}


def test_redelivered_leaves_out_messages_without_value(spark):
    rows = [(p, v) for p in (0, 1, 1) for v in (None, bytearray(b"{}"))]
    df = spark.createDataFrame(rows, "partition int, value binary").withColumn(
        "timestamp", F.lit("2025-01-01").cast("timestamp"))
    got = messages.redelivered_messages(df).select("value", "copies", "partitions").collect()
    assert [(bytes(r["value"]), r["copies"], r["partitions"]) for r in got] == [(b"{}", 3, 2)]


def test_batch_dedup_key(envelopes, local):
    keys = set()
    for m in local:
        eid = first(payload(bytes(m["value"])), "event_id")
        keys.add(eid if eid is not None else bytes(m["value"]).hex())
    got = dedup.deduplicated(envelopes)
    assert got.count() == len(keys)
    assert {r["dedup_key"] for r in got.collect()} == keys


def test_scorer_accuracy_counts_sessions_by_day(spark):
    sent = [("a", 5, "2025-03-01 23:59:00"), ("a", 0, "2025-03-02 00:10:00"), ("b", 0, "2025-03-01 10:00:00"),
            ("c", 2, "2025-03-01 11:00:00"), ("d", 0, "2025-03-03 00:00:00"), (None, 9, "2025-03-04 00:00:00")]
    rows = [(json.dumps({"session_id": s, "n": n}).encode(), at) for s, n, at in sent] + [(b"no payload", "2025-03-05 00:00:00")]
    envelopes = spark.createDataFrame(rows, "value binary, at string").selectExpr("value", "cast(concat(at, 'Z') as timestamp) as timestamp")
    booked = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "session_id string")
    got = {str(r.day): tuple(r)[1:] for r in messages.scorer_accuracy_daily(envelopes, booked).collect()}
    assert got == {"2025-03-01": (3, 2, 2, 1, 0.5, 0.5), "2025-03-03": (1, 0, 0, 0, None, None)}
