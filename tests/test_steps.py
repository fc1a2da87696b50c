"""Single-step jobs over the stored tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from cartwheel.operators import messages
from cartwheel.operators.baskets import transaction_lines
from cartwheel.operators.scoring import threshold_scorer
from cartwheel.plans import steps


def test_product_keys_and_labelled_lines(spark, sf001):
    product = spark.read.parquet(os.path.join(sf001, "product.parquet"))
    keys = steps.product_keys(spark, sf001)
    assert keys.columns == ["product_id", "category_id"] and keys.count() == product.count()
    lines = steps.labelled_lines(spark, sf001)
    tx = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    assert lines.count() >= transaction_lines(tx).count()
    assert lines.filter("product_id is null and cat_level1 is not null").count() == 0


def test_encoded_messages_follow_the_stamp_rule(spark, sf001):
    encoded = steps.encode_messages(spark, sf001)
    clicks = spark.read.parquet(os.path.join(sf001, "click_stream.parquet"))
    rows = encoded.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(clicks.count()))
    for r in rows[:2000]:
        p = r["position"]
        assert r["ts"] == steps.BACKFILL_START + (p // 750) * 5 + (p % 750) // 150
        payload = json.loads(r["value"])
        assert payload["ts"] == r["ts"] and set(payload) >= {"event_id", "session_id"}
    ids = [(json.loads(r["value"])["event_id"], json.loads(r["value"])["session_id"]) for r in rows]
    assert ids == sorted(ids)


def test_first_messages_and_widening(spark, sf001):
    first = steps.first_messages(spark, sf001).collect()
    assert len(first) == 100
    keys = [(r["timestamp"], r["partition"], r["offset"]) for r in first]
    assert keys == sorted(keys)
    wide = steps.messages_to_table(spark, sf001)
    extra = wide.columns[3:]
    assert extra == sorted(extra) and "event_name" in extra
    envelopes = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    assert wide.count() == envelopes.count()


def test_batch_threshold_score(spark, sf001):
    envelopes = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    want = threshold_scorer(1.0)(messages.parse_messages(envelopes)).agg(F.sum("prediction")).first()[0]
    got = steps.threshold_score(spark, sf001).agg(F.sum("prediction")).first()[0]
    assert got == want
    sums = steps.numeric_sum(spark, sf001)
    assert sums.count() == envelopes.count()
