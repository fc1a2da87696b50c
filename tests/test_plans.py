"""Physical plan shape: pruning, partial aggregation, top-k, no Python in hot paths."""

from __future__ import annotations

import os

import pytest

from cartwheel.operators import baskets, clicks, messages, revenue
from cartwheel.operators.scoring import threshold_scorer


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet"))
            for n in ("transactions", "product", "category", "click_stream", "topic_messages")}


def test_lines_parse_each_basket_once(t):
    plan = optimized(baskets.transaction_lines(t["transactions"]))
    assert plan.count("jsontostructs") + plan.count("from_json") == 1


def test_top_categories_prunes_and_preaggregates(t):
    top = revenue.top_categories(t["product"], t["category"], t["transactions"], 10)
    plan = physical(top)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<product_metadata:string>" in plan
    assert "partial_sum" in plan


def test_threshold_scorer_stays_in_the_jvm(t):
    scored = threshold_scorer(1.0)(messages.parse_messages(t["topic_messages"]))
    plan = physical(scored)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_session_reports_aggregate_map_side(t):
    plan = physical(clicks.session_summary(t["click_stream"]))
    assert "partial_count" in plan or "partial_" in plan


def test_transitions_need_no_session_window(t):
    plan = physical(clicks.event_transition_counts(t["click_stream"]))
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "transactions.parquet")).filter(
        "customer_id = '100'")
    plan = physical(revenue.customer_revenue(df))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,100)]" in plan
