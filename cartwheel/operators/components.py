"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """(a, low): for each node of (a, b) links, the smallest among itself and its neighbours."""
    return links.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach, itself included.

    ``links`` has one row (a, b) per link, in any direction. Each round hangs the
    larger neighbours of every node, then its smaller ones, on the smallest
    node around it. Chains shrink by a factor each round, so even very long ones
    take few. Rounds are checkpointed, and nothing but two numbers a round
    reaches the driver.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    state, before = materialize(ordered), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        # Neighbours larger than a node move to the smallest node around it ...
        around = _both_ways(state)
        up = around.join(_lowest(around), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # ... and so do its smaller ones, and the node itself.
        low = _lowest(up)
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b")))
        state = materialize(down.filter("a != b").distinct())
    leaves = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())
