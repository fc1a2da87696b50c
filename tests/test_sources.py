"""CSV readers and writers, table loading and the folder topic."""

from __future__ import annotations

import os
import warnings

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.backfill import backfill, backfill_messages
from cartwheel.sources import tables
from cartwheel.sources.topics import Topic, read_topic


def test_round_trip_keeps_json_cells(spark, scratch):
    # Made-up rows for the test: JSON with commas and quotes, padded and empty cells.
    df = spark.createDataFrame(
        [("t1", '[{"product_id": 1, "quantity": 2, "item_price": 10.0}]', " padded "),
         ("t2", "[{'product_id': 1}]", None), ("t3", 'say "hi", then', "")],
        "booking_id string, product_metadata string, note string",
    )
    tables.write_csv(df, f"{scratch}/t.csv")
    back = tables.csv_scan(spark, f"{scratch}/t.csv")
    assert back.columns == df.columns
    got = tables.round_trip_counts("t", df, back).first()
    assert (got["rows_written"], got["rows_read"], got["rows_equal"]) == (3, 3, 3)
    assert {r["product_metadata"] for r in back.collect()} == {r["product_metadata"]
                                                               for r in df.collect()}


def test_load_tables_warns_once_per_missing_file(spark, scratch):
    df = spark.createDataFrame([("1", "a")], "category_id string, cat_level1 string")
    tables.write_csv(df, f"{scratch}/category.csv")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        loaded = tables.load_tables(spark, scratch)
    assert loaded["category"] is not None and loaded["customer"] is None
    assert len(caught) == 3
    inventory = {r["table_name"]: (r["present"], r["rows"])
                 for r in tables.table_inventory(spark, loaded).collect()}
    assert inventory == {"category": (True, 1), "customer": (False, None),
                         "product": (False, None), "transactions": (False, None)}


def test_click_csv_keeps_line_breaks_and_empty_text(spark, scratch):
    path = os.path.join(scratch, "clicks.csv")
    # Made-up click rows for the test: a quoted line break, doubled quotes, empty cells.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('sid,name,meta\n')
        fh.write('s1,SEARCH,"{""search_keywords"": ""red\nshoes""}"\n')
        fh.write('s2,,""\n')
        fh.write('s3,HOMEPAGE,\n')
    got = tables.click_csv_scan(spark, path).orderBy("sid").collect()
    assert [tuple(r) for r in got] == [
        ("s1", "SEARCH", '{"search_keywords": "red\nshoes"}'),
        ("s2", "", ""),
        ("s3", "HOMEPAGE", ""),
    ]


def test_a_log_in_several_files_is_read_by_several_tasks(spark, scratch):
    # Made-up click rows for the test, with a quoted line break in every cell of the last column.
    log = spark.createDataFrame([(f"s{i}", f'{{"q": "red\n{i}"}}') for i in range(40)], "sid string, meta string").coalesce(1)
    tables.write_csv(log, f"{scratch}/log.csv", rows_per_file=5)
    back = tables.click_csv_scan(spark, f"{scratch}/log.csv")
    assert sorted(back.collect()) == sorted(log.collect())
    read_together = [len(rows) for rows in back.rdd.glom().collect()]
    assert len(read_together) > 1 and max(read_together) < 40


def test_backfill_publishes_every_row_with_stamps(spark, scratch):
    log = spark.createDataFrame(
        [(f"e{i:02d}", "s", None if i == 3 else "x") for i in range(12)] + [("e05", "s", "x")],
        "event_id string, session_id string, event_metadata string",
    )
    topic = Topic("t", path=f"{scratch}/topic", partitions=3)
    backfill(log, topic, start=1000, batch_size=5, pause_s=2)
    schema = "event_id string, session_id string, event_metadata string, ts bigint"
    got = read_topic(spark, topic).select(
        "partition", "offset", F.from_json(F.col("value").cast("string"), schema).alias("m"))
    rows = got.select("partition", "offset", "m.*").collect()
    assert len(rows) == 13
    assert {(r["partition"], r["offset"]) for r in rows} == {(p % 3, p // 3) for p in range(13)}
    by_id = sorted((r["event_id"], r["ts"], r["event_metadata"]) for r in rows)
    assert by_id[3] == ("e03", 1001, "")
    assert [t for _, t, _ in by_id] == [1000, 1000, 1001, 1001, 1002, 1002, 1002, 1003, 1003,
                                        1004, 1004, 1004, 1005]


def test_backfill_rejects_zero_pause(spark):
    log = spark.createDataFrame([("e", "s")], "event_id string, session_id string")
    with pytest.raises(ValueError):
        backfill_messages(log, 0, 10, 0)


def test_publish_appends_after_existing_offsets(spark, scratch):
    topic = Topic("t", path=f"{scratch}/topic", partitions=2)
    first = spark.range(4).select(F.col("id").alias("position"),
                                  F.col("id").cast("string").alias("value"))
    from cartwheel.sources.topics import publish
    publish(first, topic, position="position")
    publish(first, topic, position="position")
    offsets = sorted((r["partition"], r["offset"]) for r in read_topic(spark, topic).collect())
    assert offsets == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_split_tables_hold_every_row(spark, scratch):
    from cartwheel.operators.baskets import split_baskets, write_basket_split
    from cartwheel.operators.customers import split_shoppers, write_shopper_split
    tx = spark.createDataFrame(
        [("a", "[]"), ("b", None), ("c", "[1, 2]"), ("c", "[1, 2]"),
         ("d", '[{"product_id":1,"quantity":1,"item_price":2.0}]')],
        "booking_id string, product_metadata string")
    clean, quarantine = split_baskets(tx)
    write_basket_split(clean, quarantine, f"{scratch}/clean", f"{scratch}/quarantine")
    back = spark.read.parquet(f"{scratch}/clean").count() + spark.read.parquet(
        f"{scratch}/quarantine").count()
    assert back == tx.count()
    # Made-up shopper rows for the test.
    shoppers = spark.createDataFrame(
        [("1", " Ann@Example.COM ", "f", "1990-01-31"), ("2", "bad@", "M", "1900-01-01"),
         ("2", "bad@", "M", "1900-01-01"), ("3", None, "q", "2025-02-30")],
        "customer_id string, email string, gender string, birthdate string")
    ok, breaches = split_shoppers(shoppers)
    write_shopper_split(ok, breaches, f"{scratch}/shoppers", f"{scratch}/breaches")
    assert [(r["customer_id"], r["email"], r["gender"]) for r in
            spark.read.parquet(f"{scratch}/shoppers").collect()] == [("1", "ann@example.com", "F")]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/breaches").collect()) == [
        ("2", "birthdate"), ("2", "email"), ("3", "birthdate"), ("3", "email"), ("3", "gender")]


def test_kafka_transport_options(spark):
    from pyspark.errors import AnalysisException

    from cartwheel.sources.topics import _kafka_options, read_topic, read_topic_stream
    topic = Topic("shop.clickstream.v1", bootstrap_servers="broker:9092", min_partitions=64,
                  options={"kafka.security.protocol": "SSL"})
    assert _kafka_options(topic) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "shop.clickstream.v1",
        "minPartitions": "64", "kafka.security.protocol": "SSL"}
    try:
        read_topic(spark, topic)
        read_topic_stream(spark, topic, "latest")
    except AnalysisException as err:
        assert "kafka" in str(err).lower()
    with pytest.raises(ValueError):
        read_topic_stream(spark, topic, "middle")


def test_top_categories_from_csv_exports(spark, sf0001, scratch):
    from cartwheel.plans import shop
    for name in ("category", "product", "transactions"):
        tables.write_csv(spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")),
                         f"{scratch}/full/{name}.csv")
        if name != "product":
            tables.write_csv(spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")),
                             f"{scratch}/partial/{name}.csv")
    from_csv = shop.top_categories_from_csv(spark, f"{scratch}/full")
    from_parquet = shop.top_categories(spark, sf0001)
    got, want = from_csv.collect(), from_parquet.collect()
    assert [(r[0], r[1]) for r in got] == [(r[0], r[1]) for r in want]
    assert all(abs(a[2] - b[2]) <= 1e-9 * abs(b[2]) for a, b in zip(got, want))
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert shop.top_categories_from_csv(spark, f"{scratch}/partial") is None
    assert len(caught) == 1


def test_spread_only_repartitions_narrow_inputs(spark, scratch):
    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert tables.spread(wide) is wide
    spark.range(0, 1000).coalesce(1).write.parquet(f"{scratch}/one")
    narrow = spark.read.parquet(f"{scratch}/one")
    spread_out = tables.spread(narrow)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_out.count() == 1000


def test_backfill_sorts_a_large_log_in_as_many_tasks_as_read_it(spark):
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    log = spark.range(0, 1000, 1, shuffled + 9).select(F.col("id").cast("string").alias("event_id"), F.lit("s").alias("session_id"))
    messages = backfill_messages(log, 0)
    assert messages.rdd.getNumPartitions() == shuffled + 9
    assert sorted(r.position for r in messages.collect()) == list(range(1000))
