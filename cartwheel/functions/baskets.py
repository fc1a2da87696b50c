"""Basket expressions: parse a JSON basket cell and summarise it in place.

A basket is a JSON array of ``{product_id, quantity, item_price}`` objects in
one text cell. Parsing uses Spark's JSON reader, which also takes single-quoted
strings and a bare object (as a one-item array). Malformed cells give null;
fields that are quoted, fractional or out of range give null while the other
fields of the item stay.

The ``basket_*`` helpers fold over the parsed array with higher-order functions,
so per-basket totals need neither an explode nor a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.whole_json import whole_json

BASKET_DDL = "array<struct<product_id:int,quantity:int,item_price:double>>"
#: Marks the end of a parsed cell; no basket orders this many.
NO_QUANTITY = -2_147_483_648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_basket(c) -> Column:
    """JSON basket text to ``array<struct<product_id:int, quantity:int, item_price:double>>``."""
    text, options = _col(c), {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
    bare = text.rlike(r"^\s*\{")
    listed = F.when(bare, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    read = whole_json(listed, BASKET_DDL, options, f'[{{"quantity":{NO_QUANTITY}}}]',
                      lambda last: F.get(last, F.lit(0))["quantity"] == NO_QUANTITY)
    # Several objects side by side are not a basket, though they would make a list.
    return F.get(F.filter(F.array(read), lambda items: ~bare | (F.size(items) == 1)), F.lit(0))


def basket_items(parsed) -> Column:
    """Number of lines a parsed basket gives; 0 for null (missing or malformed)."""
    return F.when(_col(parsed).isNull(), F.lit(0)).otherwise(F.size(_col(parsed)))


def _line_revenues(parsed) -> Column:
    return F.transform(_col(parsed), lambda x: x["item_price"] * x["quantity"])


def basket_revenue(parsed) -> Column:
    """Sum of non-null line revenues; null when there is none."""
    revenues = F.filter(_line_revenues(parsed), lambda r: r.isNotNull())
    return F.when(
        F.size(revenues) > 0,
        F.aggregate(revenues, F.lit(0.0), lambda acc, r: acc + r),
    )


def basket_units(parsed) -> Column:
    """Sum of non-null line quantities; null when there is none."""
    quantities = F.filter(
        F.transform(_col(parsed), lambda x: x["quantity"].cast("bigint")),
        lambda q: q.isNotNull(),
    )
    return F.when(
        F.size(quantities) > 0,
        F.aggregate(quantities, F.lit(0).cast("bigint"), lambda acc, q: acc + q),
    )


def basket_has_null_revenue(parsed) -> Column:
    """True when some line of the basket has a null revenue."""
    return F.exists(_line_revenues(parsed), lambda r: r.isNull())


def basket_has_incomplete_item(parsed) -> Column:
    """True when some item is null or lacks product_id, quantity or item_price."""
    return F.exists(
        _col(parsed),
        lambda x: x.isNull()
        | x["product_id"].isNull()
        | x["quantity"].isNull()
        | x["item_price"].isNull(),
    )


def basket_product_ids(parsed) -> Column:
    """Sorted distinct non-null product ids of a basket (empty for null baskets)."""
    ids = F.filter(F.transform(_col(parsed), lambda x: x["product_id"]), lambda i: i.isNotNull())
    return F.array_sort(F.array_distinct(F.coalesce(ids, F.array().cast("array<int>"))))
