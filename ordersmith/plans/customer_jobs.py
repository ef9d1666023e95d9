"""Reports about customers: coming back, segments and recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.functions.dates import leading_day
from ordersmith.operators.customers import monthly_retention, segmented
from ordersmith.operators.orders import unique_orders
from ordersmith.operators.recommendations import hit_shares, recommend
from ordersmith.plans.revenue_reports import customer_rfm
from ordersmith.sources.catalog import read_table

log = logging.getLogger(__name__)

# Reference SQL (DuckDB), over views named after the tables.
CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT DISTINCT order_customer_id AS customer,
    date_trunc('month', TRY_CAST(substr(order_date, 1, 10) AS DATE)) AS month
  FROM retail_orders
  WHERE order_customer_id IS NOT NULL AND regexp_matches(substr(order_date, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
    AND TRY_CAST(substr(order_date, 1, 10) AS DATE) IS NOT NULL
), f AS (SELECT customer, MIN(month) AS first_month FROM o GROUP BY customer
), n AS (SELECT first_month, COUNT(*) AS first_month_customers FROM f GROUP BY first_month)
SELECT CAST(first_month AS DATE) AS first_month,
  CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later, COUNT(*) AS customers,
  first_month_customers, COUNT(*) / first_month_customers AS share
FROM o JOIN f USING (customer) JOIN n USING (first_month)
GROUP BY first_month, month, first_month_customers
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month."""
    return monthly_retention(read_table(spark, root, "retail_orders"))


def customer_segments(spark: SparkSession, root: str, segments: int = 4) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they order.

    Only finished orders with a date count.  Segment 1 has the highest mean revenue.
    """
    customers = workspace.saved(customer_rfm(spark, root), "customer-measures")
    last = customers.agg(F.max("last_order_day")).scalar()
    measures = customers.select(
        F.col("customer_id").alias("order_customer_id"),
        F.datediff(last, "last_order_day").alias("recency_days"),
        F.col("frequency").alias("finished_orders"),
        F.coalesce("monetary", F.lit(0.0)).alias("revenue"),
    )
    return segmented(measures, ["recency_days", "finished_orders", "revenue"], "revenue", segments)


def dated_purchases(spark: SparkSession, root: str) -> DataFrame:
    """customer_id, order_id, product_id and day of each line whose order has a customer and a date."""
    orders = unique_orders(read_table(spark, root, "retail_orders"), "order_date", "order_customer_id").select(
        "order_id", F.col("order_customer_id").alias("customer_id"), leading_day("order_date").alias("day")
    )
    lines = read_table(spark, root, "order_lines").select(
        F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id")
    )
    return lines.join(orders.where("customer_id is not null and day is not null"), "order_id")


def product_recommendations(
    spark: SparkSession, root: str, cut_off: str = "2014-07-01", products: int = 10
) -> DataFrame:
    """The products that each customer is most likely to buy next, learned from purchases before a day.

    What was bought from that day on only serves to log how good the recommendations were.
    """
    purchases = workspace.saved(dated_purchases(spark, root), "purchases")
    day = F.lit(cut_off).cast("date")
    before, after = purchases.where(F.col("day") < day), purchases.where(F.col("day") >= day)
    found = workspace.saved(recommend(before, products), "recommendations")
    shares = hit_shares(found, before, after).first()
    log.info(
        "bought from %s on: %s of the recommended products, %s of all possible ones",
        cut_off, shares["recommended_bought"], shares["possible_bought"],
    )
    return found.withColumnRenamed("customer_id", "order_customer_id")
