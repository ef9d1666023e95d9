"""Hand-made rows for ties, nulls, orphans and threshold boundaries, run through the jobs.

All rows are made up for the test: five orders of three customers, seven lines (one of an
unknown order), and four book descriptions.
"""

import tempfile
from collections import Counter

import pytest
from ordersmith.plans import catalog_reports, join_reports, order_reports
from ordersmith.sources.catalog import SCHEMAS, table_path

ORDERS = [
    (1, "2013-12-05 00:00:00", 10, "CLOSED"),
    (2, "2014-01-07 00:00:00", 10, "COMPLETE"),
    (3, "2014-01-31 23:59:59", 11, "COMPLETE"),
    (4, "2014-01-15 00:00:00", 11, "PENDING"),
    (5, "2014-02-01 00:00:00", None, None),
]
LINES = [
    (1, 1, 10, 1, 400.00, 400.00),
    (2, 1, 20, 2, 600.00, 300.00),
    (3, 2, 20, 1, 300.00, 300.00),
    (4, 2, 40, 3, 300.00, 100.00),
    (5, 2, 50, 1, 399.99, 399.99),
    (6, 3, 40, 12, 1200.00, 100.00),
    (7, 99, 30, 1, 5.00, 5.00),
]
SHOPPERS = [(c, f"first{c}", f"last{c}", None, "XXXXXXXXX", None, None, None, None) for c in (10, 11, 12)]
BOOKS = [
    (1, "a", "t1", 1, 1.0, "hate and love", None, None),
    (2, "a", "t2", 2, 1.0, "whatever", None, None),
    (3, "b", "t3", 3, 1.0, "LOVE", None, None),
    (4, "b", "t4", 4, 1.0, None, None, None),
]


@pytest.fixture(scope="module")
def shop(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    for name, rows in [("retail_orders", ORDERS), ("order_lines", LINES), ("shoppers", SHOPPERS), ("books", BOOKS)]:
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_finished_orders_of_month(spark, shop):
    assert ids(order_reports.finished_orders_of_month(spark, shop, "2014-01"), "order_id") == [2, 3]


def test_join_row_counts(spark, shop):
    assert join_reports.orders_items_inner(spark, shop).count() == 6
    assert join_reports.orders_items_left(spark, shop).count() == 8
    assert join_reports.orders_items_full(spark, shop).count() == 9


def test_anti_joins(spark, shop):
    assert ids(join_reports.orders_without_items(spark, shop), "order_id") == [4, 5]
    assert ids(join_reports.customers_without_orders(spark, shop), "customer_id") == [12]


def test_month_set_operations(spark, shop):
    args = dict(first="2013-12", second="2014-01")
    assert join_reports.products_sold_both_months_all(spark, shop, **args).count() == 6
    assert ids(join_reports.products_sold_either_month(spark, shop, **args), "product_id") == [10, 20, 40, 50]
    assert ids(join_reports.products_sold_both_months(spark, shop, **args), "product_id") == [20]
    assert ids(join_reports.products_sold_first_month_only(spark, shop, **args), "product_id") == [10]


def test_status_flags_and_actions(spark, shop):
    flags = {r.order_id: r.not_closed for r in order_reports.order_status_flags(spark, shop).collect()}
    assert [flags[i] for i in range(1, 6)] == [0, 1, 1, 1, 0]
    actions = Counter(r.action for r in order_reports.order_status_actions(spark, shop).collect())
    assert actions == {"No Action": 3, "Pending Action": 1, "Risky": 1}


def test_theme_rule_order(spark, shop):
    counts = {r.Themes: r["count"] for r in catalog_reports.book_theme_counts(spark, shop).collect()}
    assert counts == {"Love_Theme": 1, "Hate_Theme": 1, "Other_Themes": 2}
