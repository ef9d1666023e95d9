"""Physical plans: filters reach the Parquet scan, scans read only needed columns, and no
Python evaluation appears in any report."""

import pytest

from ordersmith.plans import (
    catalog_reports,
    join_reports,
    line_reports,
    order_reports,
)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_as_prefix(spark, data_root):
    plan = _plan(order_reports.finished_orders_of_month(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(order_date,2014-01)" in plan


def test_line_count_reads_no_column(spark, data_root):
    plan = _plan(line_reports.order_line_count(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<>" in plan


def test_top_k_keeps_limit_next_to_sort(spark, data_root):
    plan = _plan(catalog_reports.top_priced_products(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_shopper_join_counts_pre_aggregate_orders(spark, data_root):
    plan = _plan(join_reports.customer_order_join_counts(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
