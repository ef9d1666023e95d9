"""One order holding a third of all lines, and repeated copies of one line: results stay
exact.  Tables are generated for the test and written with the declared schemas."""

import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.plans import join_reports, line_reports
from ordersmith.sources.catalog import SCHEMAS, table_path


@pytest.fixture(scope="module")
def skewed(spark):
    """Lines made up for the test: order 7 holds a third of 30,000 lines; line 1 is copied 500 times."""
    rng = np.random.default_rng(11)
    n = 30_000
    order = np.where(np.arange(n) % 3 == 0, 7, rng.integers(100, 6000, n))
    subtotal = np.round(rng.uniform(1, 500, n), 2).astype(np.float32)
    rows = [
        (int(i + 1), int(order[i]), int(rng.integers(1, 50)), 1, float(subtotal[i]), float(subtotal[i]))
        for i in range(n)
    ]
    rows += [rows[1]] * 500
    folder = tempfile.mkdtemp(prefix="skewed-")
    lines = spark.createDataFrame(rows, SCHEMAS["order_lines"])
    lines.repartition(16).write.parquet(table_path(folder, "order_lines"))
    orders = spark.createDataFrame(
        [(int(o), "2014-01-01 00:00:00", 1, "COMPLETE") for o in sorted(set(order.tolist()))],
        SCHEMAS["retail_orders"],
    )
    orders.write.parquet(table_path(folder, "retail_orders"))
    return folder, rows


def _cents(x: float) -> Decimal:
    return Decimal(float(np.float32(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_cheapest_line_with_hot_order(spark, skewed):
    folder, rows = skewed
    best = {}
    for line in set(rows):
        key = (line[4], line[0])
        if line[1] not in best or key < best[line[1]][0]:
            best[line[1]] = (key, line)
    got = {r.order_item_order_id: tuple(r) for r in line_reports.cheapest_item_per_order(spark, folder).collect()}
    assert got[7][0] == best[7][1][0]
    assert len(got) == len(best)


def test_items_inner_join_with_hot_order(spark, skewed):
    folder, rows = skewed
    assert join_reports.orders_items_inner(spark, folder).count() == len(rows)


@pytest.mark.parametrize("hot_rows", [1000, 5])
def test_ranking_spreads_hot_order_and_stays_exact(spark, skewed, hot_rows):
    folder, rows = skewed
    df = line_reports.order_items_ranked_within_order(spark, folder, hot_rows=hot_rows)
    got = {r.order_item_id: r.position for r in df.collect()}
    by_order = defaultdict(list)
    for line in set(rows):
        by_order[line[1]].append(line)
    expected = {}
    for lines in by_order.values():
        for pos, line in enumerate(sorted(lines, key=lambda r: (-r[4], r[0])), start=1):
            expected[line[0]] = pos
    assert got == expected
    hot = df.where(F.col("order_item_order_id") == 7).select("position").collect()
    assert sorted(r.position for r in hot) == list(range(1, len(hot) + 1))


@pytest.mark.parametrize("hot_rows", [100, 2, None])
def test_ranking_of_odd_lines(spark, tmp_path, hot_rows):
    """Made-up copies, missing ids and amounts that are null, not finite or -0."""
    inf, nan = float("inf"), float("nan")
    stored = [
        (1, 1, -0.0), (2, 1, 0.0), (2, 1, -0.0), (3, 1, nan), (3, 1, nan), (4, 1, None), (4, 1, None), (5, 1, inf),
        (7, 1, -inf), (5, 2, -1.5), (5, 2, -1.5), (6, None, 2.0), (None, None, 2.0), (None, None, 2.0),
    ]
    lines = spark.createDataFrame([(i, order, 5, 1, x, 1.0) for i, order, x in stored], SCHEMAS["order_lines"])
    lines.write.parquet(table_path(str(tmp_path), "order_lines"))
    df = line_reports.order_items_ranked_within_order(spark, str(tmp_path), hot_rows=hot_rows)
    assert sorted(str(tuple(r)) for r in df.collect()) == [
        "(1, 1, 0.0, 2)", "(1, 2, 0.0, 3)", "(1, 3, nan, 5)", "(1, 4, None, 6)", "(1, 5, inf, 1)", "(1, 7, -inf, 4)",
        "(2, 5, -1.5, 1)", "(None, 6, 2.0, 2)", "(None, None, 2.0, 1)",
    ]


def test_ranking_moves_lines_once(spark, skewed):
    df = line_reports.order_items_ranked_within_order(spark, skewed[0])
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_ranking_all_orders_through_hot_path(spark, tables):
    from tests.oracle import assert_same_rows

    df = line_reports.order_items_ranked_within_order(spark, tables, hot_rows=1)
    assert_same_rows(df, tables, line_reports.ORDER_ITEMS_RANKED_WITHIN_ORDER_SQL)


def test_ranking_with_many_hot_groups_uses_the_join_plan(spark, tables):
    from ordersmith.operators.ranking import row_number_within
    from ordersmith.sources.catalog import read_table
    from tests.oracle import assert_same_rows

    lines = read_table(spark, tables, "order_lines").select(
        "order_item_order_id", "order_item_id", "order_item_subtotal"
    ).distinct()
    sub = F.col("order_item_subtotal")
    df = row_number_within(
        lines, "order_item_order_id", [sub.isNull(), -sub, F.col("order_item_id")], "position",
        hot_rows=1, max_hot_groups=3,
    ).select("order_item_order_id", "order_item_id", "order_item_subtotal", "position")
    assert_same_rows(df, tables, line_reports.ORDER_ITEMS_RANKED_WITHIN_ORDER_SQL)
