"""Connected components, linked accounts, recommendations and carried searches on small made-up graphs and logs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import accounts, clicks, recommendations
from cartwheel.operators.components import connected_components
from compare import rows_of_spark


def components_of(links):
    low = {n: n for link in links for n in link}
    for a, b in links * len(low) if len(low) < 60 else sorted(links) * 2:
        low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_random_links(spark):
    rng = random.Random(2)
    links = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(30)]
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    linked = [link for link in links if link[0] != link[1]]
    assert {r.node: r.component for r in got} == components_of(linked) and len(got) == len({n for link in linked for n in link})


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(2000)]
    hub = [(5000, 5001 + i) for i in range(2000)]
    got = connected_components(spark.createDataFrame(chain + hub, "a int, b int"))
    assert sorted(map(tuple, got.groupBy("component").count().collect())) == [(0, 2001), (5000, 2001)]
    assert connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()


def test_busy_session_forms_no_pairs(spark):
    rows = [(f"c{i:04}", "busy") for i in range(3000)]  # one session with bookings by all
    rows += [(f"c{i:04}", f"s{i // 2}") for i in range(100)] + [("c0001", "x"), ("c0002", "x"), ("c0001", "x"), (None, "x"), ("c0003", None)]
    links = accounts.account_links(spark.createDataFrame(rows, "customer_id string, session_id string"))
    assert sorted(map(tuple, links.collect())) == sorted(
        [(f"c{i:04}", f"c{i + 1:04}") for i in range(0, 100, 2)] + [("c0001", "c0002")])


def test_links_equal_brute_force(spark):
    rng = random.Random(9)
    rows = [(f"c{rng.randrange(25)}", f"s{int(rng.paretovariate(0.7)) % 40}") for _ in range(160)]
    got = accounts.linked_accounts(spark.createDataFrame(rows, "customer_id string, session_id string")).collect()
    held = {c: {s for d, s in rows if d == c} for c, _ in rows}
    links = [(a, b) for a in held for b in held if a < b and len(held[a] & held[b]) >= 2]
    low = components_of(links)
    sizes = list(low.values())
    assert sorted(map(tuple, got)) == sorted((c, g, sizes.count(g), sum(c in link for link in links)) for c, g in low.items())


def test_bought_products_are_never_recommended(spark, sf001):
    transactions = spark.read.parquet(f"{sf001}/transactions.parquet")
    found = recommendations.product_recommendations(transactions)
    assert found.join(recommendations.purchase_history(transactions), ["customer_id", "product_id"]).isEmpty()


@pytest.mark.parametrize("block", [1, 7])
def test_searches_are_carried_over_blocks(spark, sf001, block):
    log = spark.read.parquet(f"{sf001}/click_stream.parquet").filter(F.col("session_id") < "4")
    assert rows_of_spark(clicks.search_product_views(log, block)) == rows_of_spark(clicks.search_product_views(log))
