"""Each report with reference SQL returns the same rows as that SQL (DuckDB) at sf0.01."""

from __future__ import annotations

import pytest

from cartwheel.operators.sql import available, reference_sql
from cartwheel.plans import clicks, customers, messages, shop
from compare import diff, duck, rows_of_duck, rows_of_spark

PLAN_MODULES = (shop, clicks, customers, messages)


def job(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, sf001, con, name):
    got = rows_of_spark(job(name)(spark, sf001))
    want = rows_of_duck(con, reference_sql(name))
    assert diff(got, want) == ""


@pytest.fixture(scope="module")
def odd_folder(data_root):
    import os
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scale folders")
    return folder


ODD_CHECKS = ["top_categories", "category_revenue_rollup", "transaction_lines",
              "basket_parse_quarantine", "transaction_total_mismatch", "duplicate_product_ids",
              "category_label_collisions", "products_without_category", "session_summary",
              "event_transition_counts", "shopper_profile_quarantine", "signup_cohort_retention",
              "search_product_views", "linked_accounts", "product_recommendations",
              "basket_margin", "product_return_rate", "sales_by_location"]


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    con = duck(odd_folder)
    got = rows_of_spark(job(name)(spark, odd_folder))
    assert diff(got, rows_of_duck(con, reference_sql(name))) == ""
