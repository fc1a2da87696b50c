"""Jobs over tables stored as one file each, and over the same tables stored as folders of files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwheel.plans import messages, streams
from compare import rows_of_spark

START = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)


def shop_rows():
    """Clicks, messages and orders made up for these tests: every third session books."""
    clicks = []
    for n in range(24):
        names = ["HOMEPAGE", "SEARCH", "ADD_TO_CART" if n % 2 else "SCROLL", "BOOKING"]
        for k, name in enumerate(names[: 4 if n % 3 == 0 else 3]):
            at = START + dt.timedelta(minutes=7 * n + k)
            clicks.append({"session_id": f"s{n}", "event_name": name, "event_time": at.strftime("%Y-%m-%dT%H:%M:%SZ"),
                           "event_id": f"e{n}-{k}", "traffic_source": "WEB" if n % 4 else "MOBILE", "event_metadata": None})
    topic = [{"key": None, "value": json.dumps(c | {"ts": 1740787200 + 60 * i}).encode(), "topic": "t",
              "partition": i % 3, "offset": i // 3, "timestamp": START + dt.timedelta(minutes=i), "timestampType": 0} for i, c in enumerate(clicks)]
    orders = [{"booking_id": f"b{i}", "product_metadata": json.dumps([{"product_id": i % 4, "quantity": 1, "item_price": 2.5}])}
              for i in range(12)]
    return {"click_stream": clicks, "topic_messages": topic, "transactions": orders,
            "product": [{"id": str(i), "category_id": str(i % 2)} for i in range(4)],
            "category": [{"category_id": str(i), "cat_level1": "Home", "cat_level2": f"c{i}"} for i in range(2)]}


TYPES = {"key": pa.binary(), "partition": pa.int32(), "timestampType": pa.int32(), "event_metadata": pa.string(),
         "timestamp": pa.timestamp("us", "UTC")}


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    """(folder with one file per table, folder with three files per table)."""
    single, parts = (str(tmp_path_factory.mktemp(n)) for n in ("single", "parts"))
    for name, rows in shop_rows().items():
        table = pa.table({c: pa.array([r[c] for r in rows], TYPES.get(c)) for c in rows[0]})
        pq.write_table(table, f"{single}/{name}.parquet")
        os.mkdir(f"{parts}/{name}.parquet")
        for i in range(3):
            pq.write_table(table.take(pa.array(range(i, len(rows), 3), pa.int64())), f"{parts}/{name}.parquet/part-{i}.parquet")
    return single, parts


@pytest.mark.parametrize("job", [
    messages.decode_messages,
    streams.purchase_propensity_stream,
    streams.score_clickstream,
    streams.score_clickstream_custom,
    streams.score_clickstream_default,
    streams.stream_dedup_messages,
    streams.top_categories_stream,
    streams.topic_tail,
    streams.visits_stream,
    streams.windowed_event_counts_stream,
], ids=lambda job: job.__name__)
def test_a_table_may_be_a_folder_of_files(spark, stored, job):
    single, parts = (rows_of_spark(job(spark, folder)) for folder in stored)
    assert single and single == parts
