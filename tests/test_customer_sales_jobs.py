"""Customer reports, the sales table and the audit, against SQL, plain Python or their laws."""

import numpy as np
import pytest

from ordersmith.operators import customers, recommendations
from ordersmith.plans import customer_jobs, sales_jobs, stream_jobs
from ordersmith.sources.catalog import SCHEMAS, table_path
from tests.oracle import assert_same_rows

CASES = {
    "customer_retention": (customer_jobs.customer_retention, customer_jobs.CUSTOMER_RETENTION_SQL),
    "sales_fact_table": (sales_jobs.sales_fact_table, sales_jobs.SALES_FACT_TABLE_SQL),
    "shop_tables_audit": (sales_jobs.shop_tables_audit, sales_jobs.SHOP_TABLES_AUDIT_SQL),
    "orders_feed_log_compact": (stream_jobs.orders_feed_log_compact, stream_jobs.ORDERS_FEED_LOG_COMPACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), tables, sql)


def test_sales_look_up_products_before_lines_get_wide(spark, tmp_path, monkeypatch):
    """Rows made up for the test: repeated, with unknown products, customers, times and orders."""
    line = (1, 1, 5, 2, 9.99, 5.0)
    tables = {
        "order_lines": [line, line, (2, 1, 6, 1, None, None), (3, 2, 5, 1, 1.0, 1.0), (4, 9, 5, 1, 1.0, 1.0)],
        "retail_orders": [(1, "2014-03-01", 7, "CLOSED"), (1, "2014-03-01", 7, "CLOSED"), (2, "soon", None, None)],
        "shoppers": [(7, "Ann", "Lee", None, None, None, "Bonn", None, None)],
        "products": [(5, 3, "Kite", None, "5.0", None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(tmp_path), name))
    plans = []
    write = sales_jobs.sinks.write_month_partitions

    def noted(sales, *where):
        plans.append(sales._jdf.queryExecution().optimizedPlan().toString())
        write(sales, *where)

    monkeypatch.setattr(sales_jobs.sinks, "write_month_partitions", noted)
    quarantine = str(tmp_path / "unknown")
    sales = sales_jobs.sales_fact_table(spark, str(tmp_path), quarantine=quarantine)
    found = sales.select(
        "order_item_id", "order_month", "order_status", "customer_city", "product_name", "order_item_subtotal"
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, "2014-03", "CLOSED", "Bonn", "Kite", 9.99),
        (2, "2014-03", "CLOSED", "Bonn", None, None),
        (3, None, "UNKNOWN", None, "Kite", 1.0),
    ]
    assert [r["order_item_id"] for r in spark.read.parquet(quarantine).collect()] == [4]
    # a plan lists each join before the joins that feed it
    assert plans[0].index("Join Inner, (order_item_order_id") < plans[0].index("Join LeftOuter, (order_item_product_id")


def test_segments_are_separate(spark, tables):
    rows = customer_jobs.customer_segments(spark, tables).collect()
    values = np.log1p([[r["recency_days"], r["finished_orders"], max(r["revenue"], 0)] for r in rows])
    deviation = values.std(axis=0)
    points = (values - values.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    segment = np.array([r["segment"] for r in rows])
    assert set(segment) == {1, 2, 3, 4}
    means = np.array([points[segment == s].mean(axis=0) for s in (1, 2, 3, 4)])
    nearest = np.linalg.norm(points[:, None] - means, axis=2).argmin(axis=1) + 1
    assert (nearest != segment).mean() <= 0.01
    revenue = [np.mean([r["revenue"] for r in rows if r["segment"] == s]) for s in (1, 2, 3, 4)]
    assert revenue == sorted(revenue, reverse=True)


@pytest.mark.parametrize(("values", "segments"), [([], set()), ([5.0] * 3, {1}), ([1.0, 1.0, 9.0], {1, 2}), ([1.0, 2.0, 9.0, 99.0], {1, 2, 3, 4})])
def test_segments_of_few_customers(spark, values, segments):
    frame = spark.createDataFrame([(x, 7) for x in values], "worth double, same int")
    found = customers.segmented(frame, ["worth", "same"], "worth", 4).collect()
    assert {r["segment"] for r in found} == segments and len(found) == len(values)


def test_recommendations_are_new_complete_and_good(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = customer_jobs.product_recommendations(spark, folder).collect()
    purchases = customer_jobs.dated_purchases(spark, folder)
    before, after = (purchases.where(f"day {x} date'2014-07-01'") for x in ("<", ">="))
    own: dict[int, set[int]] = {}
    for r in before.collect():
        own.setdefault(r["customer_id"], set()).add(r["product_id"])
    products = set().union(*own.values())
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["order_customer_id"], []).append(r)
    for customer, bought in own.items():
        given = found.get(customer, [])
        assert [r["rank"] for r in given] == list(range(1, min(10, len(products - bought)) + 1))
        assert len({r["product_id"] for r in given} - bought) == len(given)
        assert all(a["score"] >= b["score"] for a, b in zip(given, given[1:]))
    frame = spark.createDataFrame([(r["order_customer_id"], r["product_id"]) for r in rows], "customer_id long, product_id long")
    shares = recommendations.hit_shares(frame, before, after).first()
    assert shares["recommended_bought"] >= 2 * shares["possible_bought"]


def test_recommendations_follow_what_a_customer_bought(spark):
    """Two groups of customers, each with products of its own; everything is equally popular."""
    draw = np.random.default_rng(3)
    rows = [
        (customer, 3 * customer + order, int(product) + 30 * (customer % 2))
        for customer in range(200)
        for order in range(3)
        for product in draw.choice(30, 4, replace=False)
    ]
    frame = spark.createDataFrame(rows, "customer_id long, order_id long, product_id long")
    found = recommendations.recommend(frame, 3).collect()
    assert len(found) == 600
    assert np.mean([r["product_id"] // 30 == r["customer_id"] % 2 for r in found]) > 0.95


def test_recommendations_are_the_best_of_all_products(spark):
    """Products of very uneven popularity, each scored for each customer without leaving any out."""
    draw = np.random.default_rng(4)
    rows = {(int(o) % 60, int(o), int(p)) for o in range(400) for p in draw.zipf(1.4, 5) % 80}
    frame = spark.createDataFrame(sorted(rows), "customer_id long, order_id long, product_id long")
    gains = {(r["product_id"], r["other_id"]): r["gain"] for r in recommendations.companions(frame).collect()}
    own: dict[int, set[int]] = {}
    for customer, _, product in rows:
        own.setdefault(customer, set()).add(product)
    products = set().union(*own.values())
    owners = {p: sum(p in bought for bought in own.values()) for p in products}
    found = {(r["customer_id"], r["rank"]): r["score"] for r in recommendations.recommend(frame, 4).collect()}
    for customer, bought in own.items():
        scores = [
            owners[p] / len(own) * (1 + sum(gains.get((q, p), 0) for q in bought) / len(bought)) for p in products - bought
        ]
        assert [found[customer, i] for i in range(1, 5)] == pytest.approx(sorted(scores, reverse=True)[:4])
