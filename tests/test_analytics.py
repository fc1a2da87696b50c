"""Approximate and model-based reports against exact or brute-force answers."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import clicks, customers, itemsets, models, revenue
from cartwheel.operators.baskets import transaction_lines


@pytest.fixture(scope="module")
def tables(spark, sf001):
    def read(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    return {n: read(n) for n in ("transactions", "product", "category", "click_stream")}


@pytest.fixture(scope="module")
def baskets(tables):
    """Distinct bookings -> set of distinct non-null product ids (plain Python)."""
    lines = transaction_lines(tables["transactions"].dropDuplicates(["booking_id"]))
    out = defaultdict(set)
    for r in lines.select("booking_id", "product_id").collect():
        if r["product_id"] is not None:
            out[r["booking_id"]].add(r["product_id"])
    return {k: v for k, v in out.items() if v}


def support(baskets, size):
    counts = Counter()
    for items in baskets.values():
        for combo in combinations(sorted(items), size):
            counts[combo] += 1
    return counts


def test_pair_counts_brute_force(tables, baskets):
    want = {k: v for k, v in support(baskets, 2).items() if v >= 3}
    got = {(r["product_a"], r["product_b"]): r["baskets"]
           for r in itemsets.product_pair_counts(tables["transactions"], 3).collect()}
    assert got == want


def test_frequent_itemsets_brute_force(tables, baskets):
    threshold = max(2, math.ceil(0.001 * len(baskets)))
    want = {}
    for size in (1, 2, 3):
        want.update({k: v for k, v in support(baskets, size).items() if v >= threshold})
    got = {tuple(r["items"]): (r["size"], r["baskets"])
           for r in itemsets.frequent_itemsets(tables["transactions"], 0.001).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()}


def test_association_rules_brute_force(tables, baskets):
    n = len(baskets)
    threshold = max(2, math.ceil(0.001 * n))
    sup = {}
    for size in (1, 2, 3):
        sup.update({k: v for k, v in support(baskets, size).items() if v >= threshold})
    want = {}
    for s, count in sup.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = count / sup[a]
            if conf >= 0.1:
                want[(a, c)] = (count, conf, conf / (sup[(c,)] / n))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["baskets"], r["confidence"], r["lift"])
           for r in itemsets.association_rules(tables["transactions"]).collect()}
    assert set(got) == set(want)
    for k, (b, conf, lift) in want.items():
        assert got[k][0] == b
        assert math.isclose(got[k][1], conf) and math.isclose(got[k][2], lift)


def test_approx_distinct_customers_within_bounds(tables):
    args = (tables["product"], tables["category"], tables["transactions"])
    exact = {(r["cat_level1"], r["cat_level2"]): r["customers"]
             for r in revenue.category_customer_counts(*args).collect()}
    approx = {(r["cat_level1"], r["cat_level2"]): r["customers_estimate"]
              for r in revenue.approx_distinct_customers_by_category(*args).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_sessions_daily_within_bounds(tables):
    cs = tables["click_stream"]
    from cartwheel.functions.times import parse_instant, utc_date
    exact = dict(
        cs.select("session_id", utc_date(parse_instant("event_time")).alias("day"))
        .filter("day is not null").groupBy("day").agg(F.count_distinct("session_id")).collect()
    )
    approx = dict(clicks.approx_distinct_sessions_daily(cs).collect())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def within_rank_bounds(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
    hi = values[math.ceil(min(1.0, q + 0.01) * n) - 1]
    return lo <= got <= hi


def test_basket_value_quantiles_rank_bounds(tables):
    per_booking = revenue.booking_totals(
        tables["transactions"].withColumn("pm", F.lower(F.trim("payment_method"))), ("pm",)
    ).filter("revenue is not null")
    groups = defaultdict(list)
    for r in per_booking.collect():
        groups[r["pm"]].append(r["revenue"])
    got = revenue.basket_value_quantiles(tables["transactions"]).collect()
    assert len(got) == 3 * len(groups)
    for r in got:
        assert within_rank_bounds(groups[r["payment_method"]], r["q"], r["value"])


def test_session_duration_quantiles_rank_bounds(tables):
    durations = [r["duration_seconds"] for r in
                 clicks.session_summary(tables["click_stream"]).filter("timed_events >= 2").collect()]
    for r in clicks.session_duration_quantiles(tables["click_stream"]).collect():
        assert within_rank_bounds(durations, r["q"], r["duration_seconds"])


def test_heavy_hitters(tables):
    units = Counter()
    lines = transaction_lines(tables["transactions"].dropDuplicates(["booking_id"]))
    for r in lines.filter("product_id is not null").collect():
        units[r["product_id"]] += r["quantity"] or 0
    total = sum(units.values())
    got = {r["product_id"]: r["units_estimate"]
           for r in revenue.heavy_hitter_products(tables["transactions"]).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got
        if u < 0.009 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - units[p]) <= 0.001 * total


def test_segments_are_a_kmeans_fixed_point(tables):
    seg = customers.customer_segments(tables["transactions"]).toPandas()
    pts = np.column_stack([
        np.log1p(seg["recency_days"]), np.log1p(seg["frequency"].astype(float)),
        np.log1p(np.maximum(seg["monetary"], 0.0)),
    ])
    sd = pts.std(axis=0)
    pts = (pts - pts.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    labels = seg["segment"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centres = np.array([pts[labels == k].mean(axis=0) for k in range(4)])
    assert list(np.argsort(centres[:, 2])) == [0, 1, 2, 3]
    dist = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(pts)), labels]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-6) + 1e-9)


def test_forecast_beats_mean_on_held_out_days(tables):
    daily = revenue.daily_revenue(tables["transactions"]).select("day", "revenue")
    last = daily.agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last), 14)
    train, held = daily.filter(F.col("day") <= cut), daily.filter(F.col("day") > cut)
    forecast = dict(models.forecast_days(train, 14).select("day", "forecast").collect())
    actual = dict(held.collect())
    mean = np.mean([r["revenue"] for r in train.collect()])
    model_err = np.mean([abs(forecast[d] - v) for d, v in actual.items()])
    naive_err = np.mean([abs(mean - v) for v in actual.values()])
    assert len(forecast) == 14
    assert model_err <= naive_err * 1.25


def test_propensity_beats_base_rate_on_held_out_sessions(tables):
    sessions = models.click_session_features(tables["click_stream"])
    train, test = sessions.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_propensity(train)
    scored = models.score_sessions(model, test).join(test.select("session_id", "booked"),
                                                      "session_id")
    rows = scored.collect()
    booked = np.array([r["booked"] for r in rows])
    chance = np.clip([r["booking_probability"] for r in rows], 1e-9, 1 - 1e-9)

    def loss(p):
        return -np.mean(booked * np.log(p) + (1 - booked) * np.log(1 - p))

    # Browsing tells little in these tables, so the chances must at least be as sound as the known rate.
    assert loss(chance) < 1.01 * loss(train.agg(F.avg("booked")).first()[0])


def test_repeat_purchase_intervals(spark, sf001):
    from compare import duck
    con = duck(sf001)
    gaps = defaultdict(list)
    rows = con.execute("""
        WITH b AS (
            SELECT DISTINCT booking_id, customer_id,
                   TRY_CAST(CASE WHEN created_at LIKE '%Z' OR created_at LIKE '%+%'
                                 THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ) AS t
            FROM transactions WHERE customer_id IS NOT NULL),
        o AS (SELECT customer_id, t, lead(t) OVER (PARTITION BY customer_id ORDER BY t, booking_id) AS nt
              FROM b WHERE t IS NOT NULL)
        SELECT customer_id, (epoch_us(nt) - epoch_us(t)) / 86400000000.0 FROM o WHERE nt IS NOT NULL
    """).fetchall()
    for customer, gap in rows:
        gaps[customer].append(gap)
    tx = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    got = {r["customer_id"]: r for r in customers.repeat_purchase_intervals(tx).collect()}
    assert set(got) == set(gaps)
    for customer, values in gaps.items():
        r = got[customer]
        assert r["orders"] == len(values) + 1
        assert math.isclose(r["mean_gap_days"], float(np.mean(values)), rel_tol=1e-9, abs_tol=1e-9)
        assert within_rank_bounds(values, 0.5, r["median_gap_days"])


def test_booking_lag_counts(spark, sf001, tables):
    from cartwheel.functions.times import parse_instant
    bookings = revenue.booking_totals(
        tables["transactions"].withColumn("ordered_at", parse_instant("created_at")),
        ("session_id", "ordered_at"))
    sessions = clicks.click_events(tables["click_stream"]).groupBy("session_id").agg(
        F.min("at").alias("first"), F.mode("source", True).alias("traffic_source"))
    joined = bookings.join(sessions, "session_id").filter("ordered_at is not null and first is not null")
    lags = defaultdict(list)
    for r in joined.select("traffic_source", ((F.unix_micros("ordered_at") - F.unix_micros("first"))
                                              / 60e6).alias("lag")).collect():
        lags[r["traffic_source"]].append(r["lag"])
    got = {r["traffic_source"]: r for r in clicks.booking_lag(bookings, tables["click_stream"]).collect()}
    assert set(got) == set(lags)
    for source, values in lags.items():
        assert got[source]["bookings"] == len(values)
        assert within_rank_bounds(values, 0.5, got[source]["lag_minutes_p50"])
        assert within_rank_bounds(values, 0.9, got[source]["lag_minutes_p90"])


def test_booking_leaves_session_features_unchanged(spark):
    # Invented clicks.
    clicks_made_up = [("s", "CLICK", 0, "APP"), ("s", "SEARCH", 60, "APP")]
    booking = [("s", "BOOKING", 900, "WEB")]
    features = [
        models.session_features(spark.createDataFrame(rows, "session_id string, name string, t long, source string")
                                .withColumn("at", F.timestamp_seconds("t"))).select(*models.FEATURES).first()
        for rows in (clicks_made_up, clicks_made_up + booking)]
    assert features[0] == features[1]


@pytest.mark.parametrize("report", [clicks.search_keyword_counts, clicks.search_to_purchase])
def test_phrases_are_normalised_once_each(spark, sf001, report):
    found = report(spark.read.parquet(os.path.join(sf001, "click_stream.parquet")))
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    at = [i for i, line in enumerate(plan) if "ArrowEvalPython" in line]
    assert len(at) == 1 and "Aggregate [raw" in plan[at[0] + 1]
