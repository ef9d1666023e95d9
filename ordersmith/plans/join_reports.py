"""Join, semi/anti join and set reports over orders, lines and shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.baskets import pairs_together
from ordersmith.operators.joins import (
    customers_without_orders as anti_customers,
)
from ordersmith.operators.joins import (
    join_row_counts,
    lines_of_months,
    orders_with_lines,
    orders_without_lines,
    outer_join,
)
from ordersmith.functions.dates import checked_month
from ordersmith.sources.catalog import read_table

# Reference SQL (DuckDB) for the reports below, over views named after the tables.
ORDERS_ITEMS_INNER_SQL = """
SELECT o.order_id, o.order_date, l.order_item_id, l.order_item_subtotal
FROM retail_orders o JOIN order_lines l ON o.order_id = l.order_item_order_id
"""

ORDERS_ITEMS_LEFT_SQL = """
SELECT o.order_id, o.order_status, l.order_item_id, l.order_item_subtotal
FROM retail_orders o LEFT JOIN order_lines l ON o.order_id = l.order_item_order_id
"""

ITEMS_ORDERS_RIGHT_SQL = """
SELECT l.order_item_id, l.order_item_order_id, l.order_item_subtotal, o.order_date, o.order_status
FROM retail_orders o RIGHT JOIN order_lines l ON o.order_id = l.order_item_order_id
"""

ORDERS_ITEMS_FULL_SQL = """
SELECT o.order_id, o.order_status, l.order_item_order_id, l.order_item_id, l.order_item_subtotal
FROM retail_orders o FULL JOIN order_lines l ON o.order_id = l.order_item_order_id
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT * FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_item_order_id = o.order_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT * FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_customer_id = s.customer_id)
"""

CUSTOMERS_LEFT_JOIN_ORDERS_SQL = """
SELECT s.customer_id, s.customer_fname, s.customer_lname, o.order_id, o.order_date, o.order_status
FROM shoppers s LEFT JOIN retail_orders o ON s.customer_id = o.order_customer_id
"""

CUSTOMER_ORDER_JOIN_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM shoppers s JOIN retail_orders o ON s.customer_id = o.order_customer_id)
         AS inner_rows,
       (SELECT COUNT(*) FROM shoppers s LEFT JOIN retail_orders o
          ON s.customer_id = o.order_customer_id) AS left_rows
"""

ITEMS_OF_MONTH_SQL = """
SELECT * FROM order_lines l
WHERE l.order_item_order_id IN (
  SELECT order_id FROM retail_orders WHERE substr(order_date, 1, 7) = '2014-01')
"""

_MONTH_PRODUCTS = """
WITH m1 AS (
  SELECT order_item_product_id AS product_id FROM order_lines
  WHERE order_item_order_id IN (SELECT order_id FROM retail_orders
                                WHERE substr(order_date, 1, 7) = '2013-12')
), m2 AS (
  SELECT order_item_product_id AS product_id FROM order_lines
  WHERE order_item_order_id IN (SELECT order_id FROM retail_orders
                                WHERE substr(order_date, 1, 7) = '2014-01')
)
"""
PRODUCTS_SOLD_EITHER_MONTH_SQL = _MONTH_PRODUCTS + "SELECT product_id FROM m1 UNION SELECT product_id FROM m2"
PRODUCTS_SOLD_BOTH_MONTHS_ALL_SQL = (
    _MONTH_PRODUCTS + "SELECT product_id FROM m1 UNION ALL SELECT product_id FROM m2"
)
PRODUCTS_SOLD_BOTH_MONTHS_SQL = (
    _MONTH_PRODUCTS + "SELECT product_id FROM m1 INTERSECT SELECT product_id FROM m2"
)
PRODUCTS_SOLD_FIRST_MONTH_ONLY_SQL = (
    _MONTH_PRODUCTS + "SELECT product_id FROM m1 EXCEPT SELECT product_id FROM m2"
)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_orders")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def orders_items_inner(spark: SparkSession, root: str) -> DataFrame:
    """Each order's date beside each of its line subtotals (inner join)."""
    return orders_with_lines(_orders(spark, root), _lines(spark, root), "inner").select(
        "order_id", "order_date", "order_item_id", "order_item_subtotal"
    )


def orders_items_left(spark: SparkSession, root: str) -> DataFrame:
    """Every order with its lines, an order without lines padded with nulls (left join)."""
    return orders_with_lines(_orders(spark, root), _lines(spark, root), "left").select(
        "order_id", "order_status", "order_item_id", "order_item_subtotal"
    )


def items_orders_right(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its order, a line of an unknown order padded with nulls (right join)."""
    return orders_with_lines(_orders(spark, root), _lines(spark, root), "right").select(
        "order_item_id", "order_item_order_id", "order_item_subtotal", "order_date", "order_status"
    )


def orders_items_full(spark: SparkSession, root: str) -> DataFrame:
    """Orders and lines matched, unmatched rows of both sides kept (full outer join)."""
    return orders_with_lines(_orders(spark, root), _lines(spark, root), "full").select(
        "order_id", "order_status", "order_item_order_id", "order_item_id", "order_item_subtotal"
    )


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Order rows that have no line (anti join)."""
    return orders_without_lines(_orders(spark, root), _lines(spark, root))


def customers_without_orders(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Shoppers who placed no order (in ``month`` 'YYYY-MM' when given), all columns."""
    orders = _orders(spark, root)
    if month is not None:
        orders = orders.where(F.col("order_date").startswith(checked_month(month)))
    return anti_customers(read_table(spark, root, "shoppers"), orders)


def customers_left_join_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper with each of their orders; shoppers without orders padded with nulls."""
    shoppers = read_table(spark, root, "shoppers")
    orders = _orders(spark, root)
    return outer_join(
        shoppers.select("customer_id", "customer_fname", "customer_lname"),
        "customer_id",
        orders.select("order_customer_id", "order_id", "order_date", "order_status"),
        "order_customer_id",
        "left",
    ).select("customer_id", "customer_fname", "customer_lname", "order_id", "order_date", "order_status")


def customer_order_join_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the inner and left joins of shoppers to orders."""
    return join_row_counts(read_table(spark, root, "shoppers"), _orders(spark, root))


def items_of_month(spark: SparkSession, root: str, month: str = "2014-01") -> DataFrame:
    """Lines of orders placed in ``month`` (a semi join; each line once per line row)."""
    orders = _orders(spark, root).where(F.col("order_date").startswith(checked_month(month))).select(
        "order_id"
    )
    lines = _lines(spark, root)
    return lines.join(orders, lines["order_item_order_id"] == orders["order_id"], "left_semi")


def _month_products(spark: SparkSession, root: str, first: str, second: str) -> DataFrame:
    """(product_id, month) per line of orders placed in either month, in one scan of each table."""
    sold = lines_of_months(_orders(spark, root), _lines(spark, root), [first, second])
    return sold.select(F.col("order_item_product_id").alias("product_id"), "month")


def products_sold_either_month(
    spark: SparkSession, root: str, first: str = "2013-12", second: str = "2014-01"
) -> DataFrame:
    """Different products sold in either month (union, then distinct)."""
    return _month_products(spark, root, first, second).select("product_id").distinct()


def products_sold_both_months_all(
    spark: SparkSession, root: str, first: str = "2013-12", second: str = "2014-01"
) -> DataFrame:
    """All product sales of both months together, repeats kept (union all)."""
    sold = _month_products(spark, root, first, second)
    a = sold.where(F.col("month") == first).select("product_id")
    b = sold.where(F.col("month") == second).select("product_id")
    return a.unionByName(b)


def products_sold_both_months(
    spark: SparkSession, root: str, first: str = "2013-12", second: str = "2014-01"
) -> DataFrame:
    """Different products sold in both months (intersection).

    Computed as one grouping of the tagged sales: a product is kept when both months occur
    among its sales.  One shuffle, with partial aggregation for popular products.
    """
    sold = _month_products(spark, root, first, second)
    return (
        sold.groupBy("product_id")
        .agg(F.count_if(F.col("month") == first).alias("a"), F.count_if(F.col("month") == second).alias("b"))
        .where((F.col("a") > 0) & (F.col("b") > 0))
        .select("product_id")
    )


def products_sold_first_month_only(
    spark: SparkSession,
    root: str,
    first: str = "2013-12",
    second: str = "2014-01",
    keep_all: bool = False,
) -> DataFrame:
    """Products sold in the first month and never in the second (difference).

    By default each product once; with ``keep_all`` every first-month sale of such a product,
    repeats kept (an anti join instead of a distinct difference).
    """
    sold = _month_products(spark, root, first, second)
    if keep_all:
        a = sold.where(F.col("month") == first).select("product_id")
        b = sold.where(F.col("month") == second).select("product_id")
        return a.join(b, "product_id", "left_anti")
    return (
        sold.groupBy("product_id")
        .agg(F.count_if(F.col("month") == first).alias("a"), F.count_if(F.col("month") == second).alias("b"))
        .where((F.col("a") > 0) & (F.col("b") == 0))
        .select("product_id")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (
  SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_lines
), n AS (
  SELECT p, COUNT(*) AS orders FROM h GROUP BY p
), t AS (
  SELECT a.p AS product_a, b.p AS product_b, COUNT(*) AS orders_together
  FROM h a JOIN h b ON a.o = b.o AND a.p < b.p GROUP BY a.p, b.p HAVING COUNT(*) >= 2
)
SELECT product_a, product_b, orders_together,
  orders_together / a.orders AS share_of_a, orders_together / b.orders AS share_of_b,
  CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT o) FROM h)
    / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM t JOIN n a ON a.p = product_a JOIN n b ON b.p = product_b
"""


def products_bought_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Products bought in the same order: how often, and how much more often than by chance."""
    lines = read_table(spark, root, "order_lines")
    pairs = pairs_together(lines, "order_item_order_id", "order_item_product_id", min_orders)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
