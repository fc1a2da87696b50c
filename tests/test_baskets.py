"""Basket parsing, order lines and the category ranking on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets, revenue

TX = "booking_id string, product_metadata string"


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture()
def shop(spark):
    category = spark.createDataFrame(
        [("10", "Apparel", "Tops"), ("20", "Apparel", "Shoes"), ("30", "Home", "Kitchen")],
        "category_id string, cat_level1 string, cat_level2 string",
    )
    product = spark.createDataFrame(
        [("1", "10"), ("002", "20"), ("3", "30"), ("4", "99"), ("x", "10")],
        "id string, category_id string",
    )
    # Made-up baskets for the test, including deliberately broken cells.
    transactions = spark.createDataFrame(
        [
            ("t1", '[{"product_id":1,"quantity":2,"item_price":10.0},'
                   '{"product_id":2,"quantity":1,"item_price":50.0}]'),
            ("t2", "[{'product_id': 1, 'quantity': 1, 'item_price': 10}]"),
            ("t3", '{"product_id":4,"quantity":1,"item_price":7.0}'),
            ("t4", '[{"product_id":77,"quantity":2,"item_price":4.0}]'),
            ("t5", '[{"product_id":3,"item_price":9.0}]'),
            ("t6", "[]"),
            ("t7", "oops"),
            ("t8", None),
        ],
        TX,
    )
    return product, category, transactions


def test_lines_one_per_item(shop):
    _, _, tx = shop
    lines = baskets.transaction_lines(tx)
    assert lines.columns == ["booking_id", "product_id", "quantity", "price", "revenue"]
    got = sorted(rows(lines, "booking_id", "product_id", "quantity", "price", "revenue"))
    assert got == [
        ("t1", 1, 2, 10.0, 20.0),
        ("t1", 2, 1, 50.0, 50.0),
        ("t2", 1, 1, 10.0, 10.0),
        ("t3", 4, 1, 7.0, 7.0),
        ("t4", 77, 2, 4.0, 8.0),
        ("t5", 3, None, 9.0, None),
    ]


def test_lines_cannot_be_unnested_twice(shop):
    _, _, tx = shop
    with pytest.raises(Exception):
        baskets.transaction_lines(baskets.transaction_lines(tx)).collect()


def test_top_categories_fixture(shop):
    product, category, tx = shop
    top = revenue.top_categories(product, category, tx, 10)
    assert rows(top, "cat_level1", "cat_level2", "total_revenue") == [
        ("Apparel", "Shoes", 50.0),
        ("Apparel", "Tops", 30.0),
        (None, None, 15.0),
        ("Home", "Kitchen", None),
    ]


def test_top_categories_missing_input_gives_none(shop):
    product, category, _ = shop
    assert revenue.top_categories(product, category, None) is None


def test_top_n_cuts_and_plans_as_top_k(shop):
    product, category, tx = shop
    top = revenue.top_categories(product, category, tx, 2)
    assert [r["cat_level2"] for r in top.collect()] == ["Shoes", "Tops"]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_repeated_dimension_keys_multiply(spark, shop):
    product, category, tx = shop
    doubled = category.unionByName(category.filter(F.col("category_id") == "20"))
    top = revenue.top_categories(product, doubled, tx, 10)
    assert ("Apparel", "Shoes", 100.0) in rows(top, "cat_level1", "cat_level2", "total_revenue")


@pytest.mark.parametrize(
    "cell, lines",
    [
        ("[1, 2]", 0),
        ("[null]", 1),
        ("[{}]", 1),
        ("", 0),
        ('[{"product_id":1,"quantity":2', 0),
        ("[{'product_id': 1, 'quantity': 1, 'item_price': None}]", 0),
        ('[{"product_id":"5","quantity":1.5,"item_price":9.0}]', 1),
        ('[{"product_id":99999999999,"quantity":-2,"item_price":3}]', 1),
    ],
)
def test_basket_cells(spark, cell, lines):
    tx = spark.createDataFrame([("b", cell)], TX)
    assert baskets.transaction_lines(tx).count() == lines


def test_field_out_of_type_is_null_others_kept(spark):
    tx = spark.createDataFrame(
        [("b", '[{"product_id":99999999999,"quantity":-2,"item_price":3}]')], TX
    )
    (line,) = baskets.transaction_lines(tx).collect()
    assert (line["product_id"], line["quantity"], line["price"], line["revenue"]) == (
        None, -2, 3.0, -6.0)


def test_quarantine_reasons(spark):
    # Made-up, deliberately malformed baskets for the test.
    tx = spark.createDataFrame(
        [
            ("a", None), ("b", "   "), ("c", "[1, 2]"), ("d", "n/a"), ("e", "[null]"),
            ("f", "[{}]"), ("g", '[{"product_id":"5","quantity":1,"item_price":9.0}]'),
            ("h", "[]"), ("i", '[{"product_id":5,"quantity":1,"item_price":9.0}]'),
            ("i", '[{"product_id":5,"quantity":1,"item_price":9.0}]'),
            ("g", '[{"product_id":"5","quantity":1,"item_price":9.0}]'),
        ],
        TX,
    )
    got = dict(rows(baskets.basket_quarantine(tx), "booking_id", "reason"))
    assert got == {"a": "missing", "b": "missing", "c": "malformed", "d": "malformed",
                   "e": "bad_item", "f": "bad_item", "g": "bad_item"}
    clean, quarantine = baskets.split_baskets(tx)
    assert clean.count() + quarantine.count() == tx.count()


def test_basket_sizes_count_bookings_once(spark):
    tx = spark.createDataFrame(
        [("a", "[]"), ("b", "oops"), ("c", '[{"product_id":1}, {"product_id":2}]'),
         ("c", '[{"product_id":1}, {"product_id":2}]')],
        TX,
    )
    got = dict(rows(baskets.basket_size_distribution(tx), "items", "baskets"))
    assert got == {0: 2, 2: 1}


def test_money_scale_sums_in_decimal(shop):
    product, category, tx = shop
    exact = revenue.top_categories(product, category, tx, 10, money_scale=2)
    assert rows(exact, "cat_level1", "cat_level2", "total_revenue") == [
        ("Apparel", "Shoes", 50.0), ("Apparel", "Tops", 30.0), (None, None, 15.0),
        ("Home", "Kitchen", None)]
