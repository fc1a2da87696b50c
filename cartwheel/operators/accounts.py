"""Customer accounts that one person or ring probably runs, linked through shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.components import connected_components
from cartwheel.session import materialize


def account_links(transactions: DataFrame, least: int = 2) -> DataFrame:
    """(a, b), a < b: accounts that booked in ``least`` or more (two at least) common sessions.

    Two accounts that share several sessions share one that is not the largest
    of either. Pairs are therefore formed only where a session is not an
    account's largest, so that one very busy session forms none. Each pair is
    then confirmed by the sessions of the account that has fewer.
    """
    if least < 2:
        raise ValueError("accounts are linked by two common sessions or more")
    booked = materialize(transactions.select(F.col("customer_id").alias("account"), "session_id").dropna().distinct())
    size = booked.groupBy("session_id").agg(F.count("*").alias("size")).filter("size > 1")
    shared = booked.join(size, "session_id")
    largest = shared.groupBy("account").agg(F.max(F.struct("size", "session_id")).alias("top"), F.count("*").alias("sessions"))
    shared = materialize(shared.join(largest.filter(F.col("sessions") >= least), "account").select(
        "account", "session_id", "sessions", (F.col("top.session_id") == F.col("session_id")).alias("is_largest")))
    rest = shared.filter("not is_largest")
    a, b = (rest.select("session_id", F.col("account").alias(n), F.col("sessions").alias(f"of_{n}")) for n in "ab")
    pairs = a.join(b, "session_id").filter("a < b").select("a", "b", "of_a", "of_b").distinct()
    fewer = F.col("of_a") <= F.col("of_b")
    asked = pairs.select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("account"),
                         F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("other"))
    sessions = shared.select("account", "session_id")
    common = asked.join(sessions, "account").select("a", "b", F.col("other").alias("account"), "session_id").join(
        sessions, ["account", "session_id"], "left_semi")
    return common.groupBy("a", "b").agg(F.count("*").alias("common")).filter(F.col("common") >= least).select("a", "b")


def linked_accounts(transactions: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size, links) of every account that has a link.

    ``group_id`` is the smallest id among all accounts reached through links,
    however long the chain; ``links`` counts the direct ones.
    """
    links = materialize(account_links(transactions))
    direct = links.select(F.explode(F.array("a", "b")).alias("customer_id")).groupBy("customer_id").agg(F.count("*").alias("links"))
    groups = materialize(connected_components(links))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").join(direct, groups["node"] == direct["customer_id"]).select(
        "customer_id", F.col("component").alias("group_id"), "group_size", "links")
