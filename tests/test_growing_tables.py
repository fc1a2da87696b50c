"""Tables that grow run by run: merged orders, a compacted log, visits. Nothing is lost or doubled."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators.orders_table import merge_orders, order_rows, read_orders
from cartwheel.operators.scoring import threshold_scorer
from cartwheel.sources.topics import Topic
from cartwheel.streaming import changes, compaction, scoring, visits
from compare import rows_of_spark


def files(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("part-*")}


@pytest.fixture(scope="module")
def transactions(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "transactions.parquet")).cache()
    yield table
    table.unpersist()


@pytest.fixture(scope="module")
def envelopes(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).cache()
    yield table
    table.unpersist()


def test_merged_orders_equal_a_fresh_table(spark, transactions, scratch):
    table, received = f"{scratch}/orders", F.lit(False)
    for low, high in (("2025-03-01", "2025-04-01"), ("2025-03-15", "2025-05-01"), ("2025-04-15", "2025-07-01")):
        part = F.col("created_at").isNull() | F.col("created_at").between(low, high)
        received |= part
        before = files(table)
        assert merge_orders(transactions.filter(part), table) > 0
        after = files(table)
        # Files of earlier loads stay as they are, and days before this load gain none.
        assert before.items() <= after.items()
        assert all(low <= p.parent.name.removeprefix("order_day=") or "HIVE" in p.parent.name for p in after.keys() - before.keys())
        stored = read_orders(spark, table)
        assert rows_of_spark(stored) == rows_of_spark(order_rows(transactions.filter(received)).select(*stored.columns))
        assert merge_orders(transactions.filter(part), table) == 0 and files(table) == after


def score(spark, topic, scratch):
    scoring.run_until_caught_up(scoring.start_scoring(spark, topic, f"{scratch}/log", f"{scratch}/ck", threshold_scorer(1.0), "available_now"))
    return scoring.read_log(spark, f"{scratch}/log").select("value", "timestamp", "json", "event_time", "prediction")


def test_compacted_log_holds_every_committed_row_once(spark, envelopes, scratch, monkeypatch):
    topic, out = Topic("shop.clickstream.v1", path=f"{scratch}/topic"), f"{scratch}/compacted"
    assert compaction.compact_log(spark, f"{scratch}/log", out) == 0
    for wave in range(3):
        envelopes.filter(F.col("offset") % 3 == wave).repartition(6).write.parquet(f"{topic.path}/wave={wave}")
        log = score(spark, topic, scratch)
        # Rows of a batch that was never committed, as a lost executor leaves them behind.
        (Path(scratch) / "log" / f"part-stray-{wave}.parquet").write_bytes(next(Path(scratch, "log").glob("part-*")).read_bytes())
        if wave == 1:  # a run that fails before its record is written
            with monkeypatch.context() as broken:
                broken.setattr(compaction, "RECORD", "run int")
                with pytest.raises(Exception):
                    compaction.compact_log(spark, f"{scratch}/log", out)
        assert compaction.compact_log(spark, f"{scratch}/log", out) > 0
        before = files(out)
        assert compaction.compact_log(spark, f"{scratch}/log", out) == 0 and files(out) == before
        compacted = compaction.read_compacted(spark, out)
        plain = ["value", "timestamp", "event_time", "prediction"]
        assert rows_of_spark(compacted.select(*plain)) == rows_of_spark(log.select(*plain))
        assert "json" in compacted.columns and compacted.filter("day != to_date(timestamp)").isEmpty()
        days = {}
        for p in before:
            if "day=" in str(p):
                days.setdefault(str(p.parent), []).append(p)
        assert max(map(len, days.values())) == 1


def batch_visits(envelopes):
    """Visits found by walking through each session's messages in Python."""
    found, rows = [], visits.parse_messages(envelopes).selectExpr("json['session_id'] s", "unix_micros(event_time) t").dropna().collect()
    for s, t in sorted(rows):
        if found and found[-1][0] == s and t - found[-1][2] <= 1800 * 10**6:
            found[-1][2:] = [t, found[-1][3] + 1]
        else:
            found.append([s, t, t, 1])
    return found


def test_visits_in_any_order_and_after_restarts(spark, envelopes, scratch, monkeypatch):
    expected = batch_visits(envelopes)
    assert len(expected) > 500 and max(v[3] for v in expected) > 1
    for way, order in (("up", F.col("timestamp")), ("down", F.desc("timestamp"))):
        topic, work = Topic("shop.clickstream.v1", path=f"{scratch}/{way}/topic"), f"{scratch}/{way}"
        waves = envelopes.withColumn("wave", F.ntile(3).over(Window.orderBy(order)))
        for wave in (1, 2, 0) if way == "down" else (0, 1, 2):
            waves.filter(F.col("wave") % 3 == wave).drop("wave").write.parquet(f"{topic.path}/wave={wave}")
            scoring.run_until_caught_up(visits.start_visits(spark, topic, f"{work}/out", f"{work}/ck", trigger="available_now"))
        got = visits.current_visits(spark, f"{work}/out").selectExpr(
            "session_id", "unix_micros(visit_start)", "unix_micros(visit_end)", "messages").collect()
        assert sorted(map(list, got)) == expected


def test_late_messages_extend_and_join_visits(spark, scratch):
    def send(name, *seconds):  # made-up messages of one session
        rows = [(f'{{"session_id":"s","ts":{t}}}'.encode(), t) for t in seconds]
        spark.createDataFrame(rows, "value binary, offset long").withColumn("timestamp", F.current_timestamp()).write.parquet(f"{scratch}/topic/wave={name}")
        topic = Topic("t", path=f"{scratch}/topic")
        scoring.run_until_caught_up(visits.start_visits(spark, topic, f"{scratch}/out", f"{scratch}/ck", trigger="available_now"))
        rows = visits.current_visits(spark, f"{scratch}/out").selectExpr("unix_seconds(visit_start)", "unix_seconds(visit_end)", "messages")
        return sorted(map(tuple, rows.collect()))

    assert send(1, 1000, 2800, 8000, 4_000_000_000) == [(1000, 2800, 2), (8000, 8000, 1), (4_000_000_000,) * 2 + (1,)]
    assert send(2, 4600, 4601)[:2] == [(1000, 4601, 4), (8000, 8000, 1)]
    assert send(3, 6300)[0] == (1000, 8000, 6)


def test_snapshots_hold_the_current_rows(spark, scratch):
    for batch in range(6):
        rows = spark.createDataFrame([(k, batch * 10 + k) for k in range(batch % 3, 4)], "k int, v int")
        rows.write.parquet(f"{scratch}/changes/batch={batch}")
        if batch == 3:
            changes.current_rows(spark, scratch, ["k"], 3).write.parquet(f"{scratch}/snapshots/batch=3")
    assert changes.newest_snapshot(spark, scratch, 9) == 3 and changes.newest_snapshot(spark, scratch, 3) is None
    assert sorted(map(tuple, changes.current_rows(spark, scratch, ["k"]).collect())) == [(0, 30), (1, 41), (2, 52), (3, 53)]
