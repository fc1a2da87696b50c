"""Distributed positions and running sums against a plain-Python ordering."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cartwheel.operators.ordering import with_positions, with_running_sum


def test_positions_are_dense_and_follow_the_order(spark):
    rng = random.Random(3)
    # Made-up keys for the test: a hot key, ties and null keys.
    rows = [(rng.choice(["hot"] * 5 + ["a", "b", None]), rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int")
    placed = with_positions(df, [F.col("k").asc_nulls_first(), F.col("t").asc()], partitions=7)
    got = sorted((r["position"], r["k"], r["t"]) for r in placed.collect())
    assert [p for p, _, _ in got] == list(range(len(rows)))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(k, t) for _, k, t in got] == want


def test_running_sum_matches_cumulative_sum(spark):
    values = [(d, float(d % 7) - 2.5) for d in range(500)]
    df = spark.createDataFrame(values, "d int, v double")
    out = with_running_sum(df, F.col("d"), "v", name="running", partitions=6)
    got = [r["running"] for r in out.orderBy("d").collect()]
    total = 0.0
    for (_, v), g in zip(values, got):
        total += v
        assert math.isclose(g, total, rel_tol=1e-12, abs_tol=1e-9)
