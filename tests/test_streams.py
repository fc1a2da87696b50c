"""Streams: equal to batch results, restarts on one checkpoint add nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import messages, revenue
from cartwheel.operators.scoring import threshold_scorer
from cartwheel.sources.topics import Topic, read_topic
from cartwheel.streaming import dedup, scoring, tail, windows
from cartwheel.streaming import revenue as revenue_stream
from compare import rows_of_spark


@pytest.fixture(scope="module")
def envelopes(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))


def folder_topic(path):
    return Topic("shop.clickstream.v1", path=path)


def scored_rows(df):
    return rows_of_spark(df.select("value", "timestamp", "event_time", "prediction"))


def run(query):
    scoring.run_until_caught_up(query, 300)


def test_scoring_stream_equals_batch(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    envelopes.write.parquet(topic.path)
    run(scoring.start_scoring(spark, topic, f"{scratch}/log", f"{scratch}/ck",
                              threshold_scorer(1.0), trigger="available_now"))
    streamed = scoring.read_log(spark, f"{scratch}/log")
    assert set(streamed.columns) == {"value", "timestamp", "json", "event_time", "prediction"}
    batch = threshold_scorer(1.0)(messages.parse_messages(envelopes))
    assert scored_rows(streamed) == scored_rows(batch)


def test_restart_adds_no_duplicates(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    even = envelopes.filter(F.col("offset") % 2 == 0)
    odd = envelopes.filter(F.col("offset") % 2 == 1)

    def once():
        run(scoring.start_scoring(spark, topic, log, ck, None, trigger="available_now"))
        return scoring.read_log(spark, log)

    even.write.parquet(f"{topic.path}/wave=1")
    n_even = even.count()
    assert once().count() == n_even
    assert once().count() == n_even
    odd.write.parquet(f"{topic.path}/wave=2")
    final = once()
    assert final.count() == envelopes.count()
    assert final.filter(F.col("prediction") != 0).count() == 0
    assert scored_rows(final) == scored_rows(
        messages.parse_messages(envelopes).withColumn("prediction", F.lit(0)))


def test_dedup_stream_one_row_per_key(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    envelopes.filter(F.col("partition") != 2).write.parquet(f"{topic.path}/wave=1")
    run(dedup.start_dedup(spark, topic, out, ck, trigger="available_now"))
    envelopes.filter(F.col("partition") == 2).write.parquet(f"{topic.path}/wave=2")
    run(dedup.start_dedup(spark, topic, out, ck, trigger="available_now"))
    got = spark.read.parquet(out)
    keys = envelopes.select(dedup.dedup_key().alias("k")).distinct().count()
    assert got.count() == keys
    assert got.select("dedup_key").distinct().count() == keys


def test_window_counts_stream_equal_batch(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    late_split = F.col("offset") < 800
    envelopes.filter(late_split).write.parquet(f"{topic.path}/wave=1")
    run(windows.start_window_counts(spark, topic, out, ck, trigger="available_now"))
    envelopes.filter(~late_split).write.parquet(f"{topic.path}/wave=2")
    run(windows.start_window_counts(spark, topic, out, ck, trigger="available_now"))
    streamed = windows.current_window_counts(spark, out)
    batch = windows.window_counts(envelopes)
    assert rows_of_spark(streamed.select("window_start", "window_end", "event_name", "messages")) \
        == rows_of_spark(batch.select("window_start", "window_end", "event_name", "messages"))


def test_window_counts_with_snapshots(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    cuts = ["2025-04-01", "2025-05-01"]
    waves = [F.col("timestamp") < cuts[0],
             (F.col("timestamp") >= cuts[0]) & (F.col("timestamp") < cuts[1]),
             F.col("timestamp") >= cuts[1]]
    for i, wave in enumerate(waves):
        envelopes.filter(wave).write.parquet(f"{topic.path}/wave={i}")
    query = windows.start_window_counts(spark, Topic("t", path=topic.path, options={
        "maxFilesPerTrigger": "1"}), out, ck, trigger="available_now", compact_every=1)
    run(query)
    assert os.path.isdir(f"{out}/_snapshots")
    streamed = windows.current_window_counts(spark, out)
    batch = windows.window_counts(envelopes)
    assert rows_of_spark(streamed.select("window_start", "window_end", "event_name", "messages")) \
        == rows_of_spark(batch.select("window_start", "window_end", "event_name", "messages"))


def test_tail_latest_delivers_only_new_messages(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    first = envelopes.filter(F.col("offset") < 1000)
    second = envelopes.filter(F.col("offset") >= 1000)
    first.write.parquet(f"{topic.path}/wave=1")
    follower = tail.TopicTail(spark, topic, f"{scratch}/out", f"{scratch}/ck",
                              starting="latest").start()
    try:
        follower.catch_up()
        second.write.parquet(f"{topic.path}/wave=2")
        follower.catch_up()
    finally:
        follower.stop()
    got = follower.read()
    assert got.count() == second.count()
    assert got.filter(F.col("offset") < 1000).count() == 0


def test_tail_restart_delivers_what_was_sent_meanwhile(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    waves = [envelopes.filter("offset < 500"), envelopes.filter("offset >= 500 and offset < 1000"),
             envelopes.filter("offset >= 1000")]
    waves[0].write.parquet(f"{topic.path}/wave=0")
    for i, wave in enumerate(waves[1:], 1):
        follower = tail.TopicTail(spark, topic, f"{scratch}/out", f"{scratch}/ck", starting="latest").start()
        try:
            follower.catch_up()
        finally:
            follower.stop()
        wave.write.parquet(f"{topic.path}/wave={i}")
    follower = tail.TopicTail(spark, topic, f"{scratch}/out", f"{scratch}/ck", starting="latest").start()
    try:
        follower.catch_up()
    finally:
        follower.stop()
    assert follower.read().count() == waves[1].count() + waves[2].count()


def test_window_counts_survive_a_wrong_clock(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    ordinary = envelopes.limit(20)
    # A made-up message dated 2100.
    future = ordinary.limit(1).withColumn("value", F.lit('{"event_name":"A","ts":4102444800}').cast("binary"))
    for i, wave in enumerate((future, ordinary)):
        wave.write.parquet(f"{topic.path}/wave={i}")
        run(windows.start_window_counts(spark, topic, f"{scratch}/out", f"{scratch}/ck", trigger="available_now"))
    counted = windows.current_window_counts(spark, f"{scratch}/out").agg(F.sum("messages")).first()[0]
    assert counted == windows.window_counts(future.unionByName(ordinary)).agg(F.sum("messages")).first()[0]


def test_tail_cap(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    envelopes.write.parquet(topic.path)
    follower = tail.TopicTail(spark, topic, f"{scratch}/out", f"{scratch}/ck", cap=25).start()
    try:
        follower.catch_up()
    finally:
        follower.stop()
    got = follower.read()
    assert got.count() == 25
    assert got.select("partition", "offset").distinct().count() == 25


def test_ranking_stream_follows_arriving_files(spark, sf001, scratch):
    tx = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    product = spark.read.parquet(os.path.join(sf001, "product.parquet"))
    category = spark.read.parquet(os.path.join(sf001, "category.parquet"))
    folder, out, ck = f"{scratch}/tx", f"{scratch}/out", f"{scratch}/ck"
    parts = tx.randomSplit([1.0, 1.0, 1.0], seed=3)

    def start():
        return revenue_stream.start_top_categories(
            spark, folder, tx.schema, product, category, out, ck, files_per_trigger=1,
            trigger="available_now")

    seen = None
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{folder}/part={i}")
        seen = part if seen is None else seen.unionByName(part)
    run(start())
    expected = revenue.top_categories(product, category, seen, 10)
    assert rows_of_spark(revenue_stream.current_ranking(spark, out)) == rows_of_spark(expected)
    run(start())
    assert rows_of_spark(revenue_stream.current_ranking(spark, out)) == rows_of_spark(expected)
    parts[2].coalesce(1).write.parquet(f"{folder}/part=2")
    run(start())
    assert rows_of_spark(revenue_stream.current_ranking(spark, out)) == rows_of_spark(
        revenue.top_categories(product, category, tx, 10))


def test_folder_topic_round_trip(spark, envelopes, scratch):
    topic = folder_topic(f"{scratch}/topic")
    envelopes.write.parquet(topic.path)
    assert read_topic(spark, topic).count() == envelopes.count()


def test_session_scoring_stream_equals_batch(spark, sf001, envelopes, scratch):
    from cartwheel.operators import models
    from cartwheel.streaming import propensity
    click_stream = spark.read.parquet(os.path.join(sf001, "click_stream.parquet"))
    model = models.fit_propensity(models.click_session_features(click_stream))
    topic = folder_topic(f"{scratch}/topic")
    early = F.col("timestamp") < "2025-04-16"
    envelopes.filter(early).write.parquet(f"{topic.path}/wave=1")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run(propensity.start_session_scoring(spark, topic, model, out, ck, trigger="available_now"))
    envelopes.filter(~early).write.parquet(f"{topic.path}/wave=2")
    run(propensity.start_session_scoring(spark, topic, model, out, ck, trigger="available_now"))
    streamed = {r["session_id"]: r for r in propensity.current_session_scores(spark, out).collect()}
    batch = {r["session_id"]: r for r in models.score_sessions(
        model, models.message_session_features(envelopes)).collect()}
    assert set(streamed) == set(batch)
    for sid, r in batch.items():
        assert streamed[sid]["prediction"] == r["prediction"]
        assert abs(streamed[sid]["booking_probability"] - r["booking_probability"]) < 1e-9
