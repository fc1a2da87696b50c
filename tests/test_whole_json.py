"""Cells that hold more or less than one JSON value, and payload keys that clash.

All cells are invented, most of them broken on purpose.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.baskets import parse_basket
from cartwheel.functions.clicks import metadata_fields, metadata_product_id, metadata_text
from cartwheel.functions.payload import parse_payload
from cartwheel.operators.messages import column_names, widen_messages


def read(spark, values, expr):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string").select("i", expr.alias("out"))
    return [r["out"] for r in sorted(rows.collect())]


def test_payloads_are_one_object(spark):
    good = {'{"a":1}': {"a": "1"}, ' {"a":-0, "b":"x: -0, y"} \n': {"a": "-0", "b": "x: -0, y"}, "{}": {},
            '{"a":[1, -0.5],"b":null}': {"a": "[1,-0.5]", "b": None}, '{"a":"\\"-0,"}': {"a": '"-0,'}}
    bad = ['{"a":1}] junk', '{"a":1}]', '{"a":1} x', '{"a":1},{"b":2}', '[{"a":1}]', "{'a':1}", "null", "", None, '{"a":1', '{"a":-0,',
           '{"a":1}]\n[{"b":1}', "7"]
    assert read(spark, [*good, *bad], parse_payload("v")) == [*good.values(), *[None] * len(bad)]


def test_baskets_are_one_list_or_object(spark):
    item = '{"product_id":1,"quantity":2}'
    good = [f"[{item}]", item, f" [ {item} ] ", "[{'product_id':1,'quantity':2}]"]
    bad = [f"[{item}] [{item}]", f"{item} {item}", f"[{item}]]", f"{item}, {item}", f"[{item}] x", f"[{item}", "null", "[1, 2]", "", None,
           f"[[{item}]]", f"[{item}],[{item}]"]
    got = read(spark, [*good, *bad], parse_basket("v"))
    assert [[tuple(i) for i in b] for b in got[: len(good)]] == [[(1, 2, None)]] * len(good) and got[len(good):] == [None] * len(bad)
    assert read(spark, ["[]", "[null]", "[{}]"], F.size(parse_basket("v"))) == [0, 1, 1]


def test_metadata_is_one_object(spark):
    cells = ['{"product_id":5,"a":1,"a":2}', '{"product_id":5} x', '{"product_id":"5"}', '{"product_id":5.5}', '{"product_id":5}', '[5]',
             '{"product_id":99999999999}', '{"x":{"a":1,"a":2}, "product_id":7}', None]
    assert read(spark, cells, metadata_product_id(metadata_fields("v")))[:7] == [5, None, None, None, 5, None, None]
    assert read(spark, ['{"q":"a b"}', '{"q":5}', "{}"], metadata_text(metadata_fields("v"), "q")) == ["a b", None, None]


@pytest.mark.parametrize("keys, names", [
    (["Id", "id", "timestamp"], ["Id", "id_2", "timestamp_2"]), (["a", "a_2", "A"], ["a", "a_2", "A_3"]), (["x"], ["x"])])
def test_column_names(keys, names):
    assert column_names(keys, ("partition", "offset", "timestamp")) == names


def test_clashing_keys_can_be_written(spark, scratch):
    value = b'{"timestamp":"t","Id":1,"id":2,"a.b":"dot"}'
    rows = spark.createDataFrame([(0, 0, value)], "partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())
    widen_messages(rows).write.parquet(f"{scratch}/wide")
    row = spark.read.parquet(f"{scratch}/wide").first().asDict()
    assert (row["Id"], row["id_2"], row["timestamp_2"], row["a.b"]) == ("1", "2", "t", "dot")
