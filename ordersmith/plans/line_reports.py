"""Reports over the order lines (``order_lines``): counts, minima, lists, ranks and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.aggregates import describe_columns, first_row_per_group
from ordersmith.operators.ranking import row_number_within
from ordersmith.sources.catalog import read_table

# Reference SQL (DuckDB) for the reports below, over views named after the tables.
ORDER_LINE_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM order_lines"

MIN_SUBTOTAL_PER_ORDER_SQL = """
SELECT order_item_order_id AS order_id, MIN(order_item_subtotal) AS min_subtotal
FROM order_lines GROUP BY order_item_order_id
"""

CHEAPEST_ITEM_OF_ONE_ORDER_SQL = """
SELECT DISTINCT * FROM order_lines
WHERE order_item_order_id = 2 AND order_item_subtotal IS NOT NULL
ORDER BY order_item_subtotal, order_item_id LIMIT 1
"""

CHEAPEST_ITEM_PER_ORDER_SQL = """
SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       order_item_subtotal, order_item_product_price
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_item_order_id
    ORDER BY order_item_subtotal IS NULL, order_item_subtotal, order_item_id) AS rn
  FROM (SELECT DISTINCT * FROM order_lines)
) WHERE rn = 1
"""

PRODUCTS_PER_ORDER_SQL = """
SELECT order_item_order_id AS order_id, list_sort(list(order_item_product_id)) AS product_ids
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_item_order_id
"""

DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

DESCRIBE_ORDER_LINES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean,
       STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min,
       CAST(MAX({c}) AS DOUBLE) AS max FROM order_lines"""
    for c in (
        "order_item_id",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_quantity",
        "order_item_subtotal",
        "order_item_product_price",
    )
)

ORDER_ITEMS_RANKED_WITHIN_ORDER_SQL = """
SELECT order_item_order_id, order_item_id, order_item_subtotal,
  CAST(row_number() OVER (PARTITION BY order_item_order_id
       ORDER BY order_item_subtotal DESC NULLS LAST, order_item_id) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM order_lines)
"""

LINES_ABOVE_SUBTOTAL_SQL = "SELECT * FROM order_lines WHERE order_item_subtotal > 1000"

ALL_ORDER_LINES_SQL = "SELECT * FROM order_lines"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def order_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored line rows, repeats and nulls included (no column is read)."""
    return _lines(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def min_subtotal_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Smallest non-null subtotal per order id of the lines (null when all are null)."""
    return _lines(spark, root).groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.min("order_item_subtotal").alias("min_subtotal")
    )


def cheapest_item_of_one_order(spark: SparkSession, root: str, order_id: int = 2) -> DataFrame:
    """The line of one order with the smallest subtotal (ties: lowest line id); no row if none.

    The order filter is pushed into the scan; the pick is a top-1 (no full sort).
    """
    lines = _lines(spark, root).where(
        (F.col("order_item_order_id") == order_id) & F.col("order_item_subtotal").isNotNull()
    )
    return lines.orderBy("order_item_subtotal", "order_item_id").limit(1)


def cheapest_item_per_order(spark: SparkSession, root: str) -> DataFrame:
    """For every order, its whole line with the smallest subtotal, ties to the lowest line id;
    when all its subtotals are null, its line with the lowest id."""
    lines = _lines(spark, root)
    subtotal = F.col("order_item_subtotal")
    return first_row_per_group(
        lines,
        ["order_item_order_id"],
        [subtotal.isNull(), subtotal, F.col("order_item_id")],
        lines.columns,
    )


def products_per_order(spark: SparkSession, root: str) -> DataFrame:
    """The product ids of each order's different lines as one ascending list.

    The list is the output, so each order's list is built in one place: partial lists are
    merged after the shuffle and sorted once per order.
    """
    lines = _lines(spark, root).select(
        "order_item_id", "order_item_order_id", "order_item_product_id"
    ).distinct()
    return lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.sort_array(F.collect_list("order_item_product_id")).alias("product_ids")
    )


def distinct_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each different line row once (all columns compared, nulls equal)."""
    return _lines(spark, root).distinct()


def describe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every order-line column."""
    return describe_columns(_lines(spark, root))


def order_items_ranked_within_order(
    spark: SparkSession, root: str, hot_rows: int | None = 100_000
) -> DataFrame:
    """Each order's different lines numbered by falling subtotal (nulls last, ties by line id).

    Orders of up to ``hot_rows`` lines are numbered by a window per order; larger ones are
    spread over several tasks (see ``ordersmith.operators.ranking``).
    """
    lines = _lines(spark, root).select(
        "order_item_order_id", "order_item_id", "order_item_subtotal"
    )
    subtotal = F.col("order_item_subtotal")
    keys = [subtotal.isNull(), -subtotal, F.col("order_item_id")]
    ranked = row_number_within(lines, "order_item_order_id", keys, "position", hot_rows, drop_copies=True)
    # adding 0 turns a stored -0 into 0
    amount = (subtotal + F.lit(0).cast("float")).alias("order_item_subtotal")
    return ranked.select("order_item_order_id", "order_item_id", amount, "position")


def lines_above_subtotal(spark: SparkSession, root: str, threshold: float = 1000) -> DataFrame:
    """Lines whose subtotal is strictly above ``threshold`` (pushed into the scan)."""
    return _lines(spark, root).where(F.col("order_item_subtotal") > threshold)


def order_lines_repartition(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The lines spread evenly (round robin) over exactly ``n`` partitions."""
    return _lines(spark, root).repartition(n)


def order_lines_coalesce(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The lines in at most ``n`` partitions, each made of whole input partitions (no shuffle)."""
    return _lines(spark, root).coalesce(n)
