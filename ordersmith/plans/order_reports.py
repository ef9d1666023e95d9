"""Reports and cleaning steps over the order headers (``retail_orders``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.functions.dates import checked_month, leading_year, parse_wall_time
from ordersmith.functions.text import FINISHED_STATUSES, standard_status, status_action
from ordersmith.operators.orders import unique_orders, with_statuses
from ordersmith.sources.catalog import read_table

# Reference SQL (DuckDB) for the reports below, over views named after the tables.
ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(*) AS order_count
FROM (SELECT DISTINCT * FROM retail_orders) GROUP BY order_status
"""

DISTINCT_ORDER_ROW_COUNT_SQL = """
SELECT COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM retail_orders)
"""

ORDER_YEARS_SQL = """
SELECT DISTINCT TRY_CAST(substr(order_date, 1, 4) AS INTEGER) AS order_year
FROM retail_orders WHERE order_date IS NOT NULL
"""

FINISHED_ORDERS_OF_MONTH_SQL = """
SELECT * FROM retail_orders
WHERE order_status IN ('COMPLETE', 'CLOSED') AND substr(order_date, 1, 7) = '2014-01'
"""

ORDERS_OF_STATUSES_SQL = """
SELECT * FROM retail_orders WHERE order_status IN ('CLOSED', 'COMPLETE')
"""

ORDERS_WITH_MISSING_VALUES_SQL = """
SELECT * FROM retail_orders
WHERE order_date IS NULL OR order_customer_id IS NULL OR order_status IS NULL
"""

ORDERS_COMPLETE_ROWS_SQL = """
SELECT order_id, order_date, order_customer_id,
       CASE WHEN order_status = 'CANCELED' THEN 'CANCELLED' ELSE order_status END AS order_status
FROM retail_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL
  AND order_status IS NOT NULL
"""

ORDERS_CLEANED_SQL = """
SELECT order_id,
  CASE
    WHEN regexp_matches(order_date, '^\\d{4}-\\d{2}-\\d{2}$')
      THEN CAST(TRY_CAST(order_date AS DATE) AS TIMESTAMP)
    WHEN regexp_matches(order_date, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
      THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP)
  END AS order_ts,
  order_customer_id,
  COALESCE(replace(upper(trim(order_status)), ' ', '_'), 'UNKNOWN') AS order_status
FROM (SELECT DISTINCT * FROM retail_orders)
"""

ORDERS_STANDARD_COLUMNS_SQL = """
SELECT order_id, order_customer_id AS customer_id, order_status, order_date, 'retail' AS source
FROM retail_orders
"""

ORDERS_SQL_VIEW_SQL = """
SELECT order_id, order_date FROM retail_orders WHERE order_status = 'CLOSED'
"""

ORDER_STATUS_ACTIONS_SQL = """
SELECT order_id, order_status,
  CASE WHEN order_status IN ('CLOSED', 'COMPLETE') THEN 'No Action'
       WHEN order_status IN ('ON_HOLD', 'PAYMENT_REVIEW', 'PENDING', 'PENDING_PAYMENT', 'PROCESSING')
         THEN 'Pending Action'
       ELSE 'Risky' END AS action
FROM retail_orders
"""

ORDER_STATUS_FLAGS_SQL = """
SELECT order_id, order_status,
  CASE WHEN order_status IS NOT NULL AND order_status <> 'CLOSED' THEN 1 ELSE 0 END AS not_closed,
  order_status LIKE '%LOS %' AS like_match,
  starts_with(order_status, 'CLO') AS starts_clo,
  suffix(order_status, 'ED') AS ends_ed
FROM retail_orders
"""

ORDER_TEXT_SLICES_SQL = """
SELECT order_id, substr(order_status, 1, 3) AS status_head,
       substr(CAST(order_id AS VARCHAR), 3, 6) AS id_mid,
       substr(CAST(order_id AS VARCHAR), 1, 6) AS id_head
FROM retail_orders
"""

ORDERS_TO_JSON_LINES_SQL = """
SELECT '{' || concat_ws(',',
    CASE WHEN order_id IS NOT NULL THEN '"order_id":' || order_id END,
    CASE WHEN order_date IS NOT NULL THEN '"order_date":' || CAST(to_json(order_date) AS VARCHAR) END,
    CASE WHEN order_customer_id IS NOT NULL THEN '"order_customer_id":' || order_customer_id END,
    CASE WHEN order_status IS NOT NULL THEN '"order_status":' || CAST(to_json(order_status) AS VARCHAR) END
  ) || '}' AS json
FROM retail_orders
"""


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of different order rows per status, grouped exactly as stored (null is a group)."""
    orders = unique_orders(read_table(spark, root, "retail_orders"), "order_status")
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


def distinct_order_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of different order rows, comparing all columns with nulls equal to nulls."""
    orders = read_table(spark, root, "retail_orders")
    return orders.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def order_years(spark: SparkSession, root: str) -> DataFrame:
    """The different years (first four characters of the date) of orders with a date."""
    orders = read_table(spark, root, "retail_orders").where(F.col("order_date").isNotNull())
    return orders.select(leading_year("order_date").alias("order_year")).distinct()


def finished_orders_of_month(
    spark: SparkSession, root: str, month: str = "2014-01", statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Finished orders whose date text starts with ``month`` ('YYYY-MM'), rows unchanged.

    Both tests are pushed into the Parquet scan (an ``IN`` and a string prefix filter), so
    row groups of other months or statuses are skipped by their statistics.
    """
    orders = read_table(spark, root, "retail_orders")
    return with_statuses(orders, statuses).where(F.col("order_date").startswith(checked_month(month)))


def orders_of_statuses(
    spark: SparkSession, root: str, statuses: Sequence[str] = ("CLOSED", "COMPLETE")
) -> DataFrame:
    """Orders whose status equals one of ``statuses`` exactly; null never matches."""
    return with_statuses(read_table(spark, root, "retail_orders"), statuses)


def orders_with_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Order rows lacking a date, a customer or a status (blank text is not missing)."""
    orders = read_table(spark, root, "retail_orders")
    return orders.where(
        F.col("order_date").isNull()
        | F.col("order_customer_id").isNull()
        | F.col("order_status").isNull()
    )


def orders_complete_rows(
    spark: SparkSession, root: str, replacements: Mapping[str, str] | None = None
) -> DataFrame:
    """Order rows without any null, with whole status values replaced by ``replacements``."""
    mapping = dict(replacements) if replacements is not None else {"CANCELED": "CANCELLED"}
    orders = read_table(spark, root, "retail_orders").na.drop(how="any")
    if not mapping:
        return orders
    return orders.na.replace(mapping, subset=["order_status"])


def orders_cleaned(spark: SparkSession, root: str, unknown_status: str = "UNKNOWN") -> DataFrame:
    """One row per order with a parsed time, standard status text and a default status."""
    orders = unique_orders(read_table(spark, root, "retail_orders"))
    return orders.select(
        "order_id",
        parse_wall_time("order_date").alias("order_ts"),
        "order_customer_id",
        standard_status("order_status").alias("order_status"),
    ).na.fill({"order_status": unknown_status})


def orders_standard_columns(spark: SparkSession, root: str, source: str = "retail") -> DataFrame:
    """Orders in the standard layout: reordered, one column renamed, none extra, a source tag."""
    orders = read_table(spark, root, "retail_orders")
    return (
        orders.withColumnsRenamed({"order_customer_id": "customer_id"})
        .withColumn("source", F.lit(source))
        .select("order_id", "customer_id", "order_status", "order_date", "source")
    )


def orders_sql_view(spark: SparkSession, root: str, status: str = "CLOSED") -> DataFrame:
    """Orders of one status selected with SQL over a named view, the status bound as a value."""
    view = workspace.unique_name("retail_orders")
    read_table(spark, root, "retail_orders").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT order_id, order_date FROM {view} WHERE order_status = :status",
        args={"status": status},
    )


def order_status_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each order's status mapped to the action it needs; unknown or null is 'Risky'."""
    orders = read_table(spark, root, "retail_orders")
    return orders.select("order_id", "order_status", status_action("order_status").alias("action"))


def order_status_flags(
    spark: SparkSession,
    root: str,
    closed: str = "CLOSED",
    like_pattern: str = "%LOS %",
    prefix: str = "CLO",
    suffix: str = "ED",
) -> DataFrame:
    """Status tests per order: open flag, wildcard match, prefix and suffix (null stays null)."""
    status = F.col("order_status")
    orders = read_table(spark, root, "retail_orders")
    return orders.select(
        "order_id",
        "order_status",
        F.when(status.isNotNull() & (status != closed), 1).otherwise(0).alias("not_closed"),
        status.like(like_pattern).alias("like_match"),
        status.startswith(prefix).alias("starts_clo"),
        status.endswith(suffix).alias("ends_ed"),
    )


def order_text_slices(spark: SparkSession, root: str) -> DataFrame:
    """Slices counted from 1: the status head, and the middle and head of the order number."""
    orders = read_table(spark, root, "retail_orders")
    id_text = F.col("order_id").cast("string")
    return orders.select(
        "order_id",
        F.substring("order_status", 1, 3).alias("status_head"),
        F.substring(id_text, 3, 6).alias("id_mid"),
        F.substring(id_text, 1, 6).alias("id_head"),
    )


def orders_to_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each order row as one JSON object text; a null value's key is left out."""
    orders = read_table(spark, root, "retail_orders")
    return orders.select(F.to_json(F.struct(*orders.columns)).alias("json"))


def any_order_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` order rows for a quick look; the limit is pushed to the scan, no sort."""
    return read_table(spark, root, "retail_orders").limit(n)
