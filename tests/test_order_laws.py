"""Queries whose output is not fixed by SQL, checked by their laws."""

import json
from collections import Counter

from pyspark.sql import functions as F

from ordersmith.plans import calendar_reports as cal
from ordersmith.plans import line_reports as lr
from ordersmith.plans import order_reports as orr
from ordersmith.sources.catalog import read_table


def test_any_order_rows_is_a_sub_multiset(spark, tables):
    got = Counter(tuple(r) for r in orr.any_order_rows(spark, tables, n=25).collect())
    everything = Counter(tuple(r) for r in read_table(spark, tables, "retail_orders").collect())
    assert sum(got.values()) == min(25, sum(everything.values()))
    assert all(everything[k] >= v for k, v in got.items())


def test_order_age_days_law(spark, tables):
    df = cal.order_age_days(spark, tables)
    assert df.select("run_date").distinct().count() == 1
    bad = df.where(
        F.col("order_day").isNotNull() & (F.date_add("order_day", F.col("age_days")) != F.col("run_date"))
    )
    assert bad.count() == 0
    assert df.where(F.col("order_day").isNull() & F.col("age_days").isNotNull()).count() == 0
    assert df.count() == read_table(spark, tables, "retail_orders").count()


def test_orders_to_json_lines_round_trip(spark, tables):
    rows = orr.orders_to_json_lines(spark, tables).collect()
    source = read_table(spark, tables, "retail_orders").collect()
    parsed = Counter()
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == [k for k in ("order_id", "order_date", "order_customer_id", "order_status") if k in obj]
        parsed[tuple(obj.get(k) for k in ("order_id", "order_date", "order_customer_id", "order_status"))] += 1
    assert parsed == Counter(tuple(r) for r in source)


def test_json_text_has_no_spaces_between_tokens(spark):
    # Made-up row for the test: quotes, a non-ASCII letter and a null status.
    df = spark.createDataFrame(
        [(1, 'x "q" é', None, None)],
        "order_id bigint, order_date string, order_customer_id bigint, order_status string",
    )
    text = df.select(F.to_json(F.struct(*df.columns))).first()[0]
    assert text == '{"order_id":1,"order_date":"x \\"q\\" é"}'


def test_repartition_gives_exactly_n_partitions(spark, tables):
    df = lr.order_lines_repartition(spark, tables, n=7)
    assert df.rdd.getNumPartitions() == 7
    assert df.count() == read_table(spark, tables, "order_lines").count()


def test_coalesce_gives_at_most_n_partitions_without_shuffle(spark, tables):
    df = lr.order_lines_coalesce(spark, tables, n=1)
    assert df.rdd.getNumPartitions() <= 1
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert df.count() == read_table(spark, tables, "order_lines").count()


def test_month_parameter_is_checked(spark, tables):
    import pytest

    with pytest.raises(ValueError):
        orr.finished_orders_of_month(spark, tables, month="2014-1")


def test_repartition_spreads_rows_evenly(spark, data_root):
    df = lr.order_lines_repartition(spark, f"{data_root}/sf0.01", n=10)
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) == 10
    assert max(sizes) - min(sizes) <= 0.05 * (sum(sizes) / 10) + 10
