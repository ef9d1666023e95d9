"""The warehouse's sales table, and an audit of the tables it is made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.functions.dates import month_text, parse_wall_time
from ordersmith.functions.money import as_double, cents
from ordersmith.functions.text import standard_status
from ordersmith.operators.compare import broken_rules, with_lookup
from ordersmith.operators.joins import unmatched
from ordersmith.operators.orders import unique_orders
from ordersmith.plans.order_reports import ORDERS_CLEANED_SQL, orders_cleaned
from ordersmith.plans.revenue_reports import CENTS_SQL
from ordersmith.sinks import files as sinks
from ordersmith.sources import files as sources
from ordersmith.sources.catalog import read_table

SALES = (
    "order_item_id BIGINT, order_id BIGINT, order_month STRING, order_ts TIMESTAMP_NTZ, order_customer_id BIGINT, "
    "order_status STRING, customer_city STRING, customer_state STRING, order_item_product_id BIGINT, "
    "product_category_id INT, product_name STRING, order_item_quantity INT, order_item_subtotal DOUBLE"
)
PRICE = r"^[0-9]+(\.[0-9]+)?\z"

# Reference SQL (DuckDB), over views named after the tables.
SALES_FACT_TABLE_SQL = f"""
SELECT l.order_item_id, o.order_id, strftime(o.order_ts, '%Y-%m') AS order_month, o.order_ts,
  o.order_customer_id, o.order_status, s.customer_city, s.customer_state, l.order_item_product_id,
  p.product_category_id, p.product_name, l.order_item_quantity,
  CASE WHEN isfinite(order_item_subtotal) THEN CAST({CENTS_SQL} AS DOUBLE) END AS order_item_subtotal
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN ({ORDERS_CLEANED_SQL}) o ON l.order_item_order_id = o.order_id
LEFT JOIN shoppers s ON o.order_customer_id = s.customer_id
LEFT JOIN products p ON l.order_item_product_id = p.product_id
"""
SHOP_TABLES_AUDIT_SQL = f"""
WITH o AS (
  SELECT r.*, c.order_ts, c.order_status AS cleaned
  FROM (SELECT DISTINCT * FROM retail_orders) r JOIN ({ORDERS_CLEANED_SQL}) c USING (order_id)
), l AS (SELECT DISTINCT * FROM order_lines)
SELECT 'order_date_invalid' AS rule, order_id AS row_id FROM o WHERE order_ts IS NULL
UNION ALL SELECT 'order_status_unclean', order_id FROM o WHERE order_status IS DISTINCT FROM cleaned
UNION ALL SELECT 'order_customer_unknown', order_id FROM o
  WHERE NOT EXISTS (SELECT 1 FROM shoppers WHERE customer_id = order_customer_id)
UNION ALL SELECT 'line_order_unknown', order_item_id FROM l
  WHERE NOT EXISTS (SELECT 1 FROM retail_orders WHERE order_id = order_item_order_id)
UNION ALL SELECT 'line_product_unknown', order_item_id FROM l
  WHERE NOT EXISTS (SELECT 1 FROM products WHERE product_id = order_item_product_id)
UNION ALL SELECT 'line_amount_missing', order_item_id FROM l
  WHERE order_item_subtotal IS NULL OR NOT isfinite(order_item_subtotal)
UNION ALL SELECT 'product_price_invalid', product_id FROM products
  WHERE product_price IS NULL OR NOT regexp_matches(product_price, '^[0-9]+(\\.[0-9]+)?$')
"""


def sales_fact_table(
    spark: SparkSession, root: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Every order line with its cleaned order, its customer and its product, stored by order month.

    The months present replace those under ``target``, so a repeated run leaves the same table.  Lines
    of unknown orders go to ``quarantine``, a folder that doesn't exist yet.  Without these arguments new
    folders are used.  Returns the table read back.
    """
    path = target or workspace.new_folder(spark, "sales")
    lines = read_table(spark, root, "order_lines")
    # the customer is looked up once per order, not once per line
    shoppers = read_table(spark, root, "shoppers").select("customer_id", "customer_city", "customer_state")
    cleaned = orders_cleaned(spark, root)
    orders = cleaned.join(shoppers, F.col("order_customer_id") == F.col("customer_id"), "left").withColumn(
        "order_month", month_text(F.to_date("order_ts").cast("string"))
    )
    sold = lines.select(
        "order_item_id",
        "order_item_order_id",
        "order_item_product_id",
        "order_item_quantity",
        as_double(cents("order_item_subtotal")).alias("order_item_subtotal"),
    ).distinct()
    products = read_table(spark, root, "products").select("product_id", "product_category_id", "product_name")
    columns = [c.split()[0] for c in SALES.split(", ")]
    # a catalogue too large to broadcast moves all lines, so it comes first, while they are still narrow
    sales = (
        sold.join(products, F.col("order_item_product_id") == F.col("product_id"), "left")
        .join(orders, F.col("order_item_order_id") == F.col("order_id"))
        .select(*columns)
    )
    sinks.write_month_partitions(sales, path, "order_month")
    unknown = unmatched(lines, "order_item_order_id", cleaned, "order_id").distinct()
    sinks.write_parquet(unknown, quarantine or workspace.new_folder(spark, "sales-quarantine"))
    return sources.read_parquet(spark, path, SALES).select(*columns)


def shop_tables_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the shop's reports would leave out or misplace, with the reason: rule, row_id."""
    shoppers, products = read_table(spark, root, "shoppers"), read_table(spark, root, "products")
    orders = unique_orders(read_table(spark, root, "retail_orders"))
    status = F.coalesce(standard_status("order_status"), F.lit("UNKNOWN"))
    bad_orders = broken_rules(
        with_lookup(orders, "order_customer_id", shoppers, "customer_id", "shopper"),
        "order_id",
        {
            "order_date_invalid": parse_wall_time("order_date").isNull(),
            "order_status_unclean": ~status.eqNullSafe(F.col("order_status")),
            "order_customer_unknown": F.col("shopper").isNull(),
        },
    )
    lines = read_table(spark, root, "order_lines").select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_subtotal"
    )
    placed = with_lookup(lines.distinct(), "order_item_order_id", orders, "order_id", "known_order")
    bad_lines = broken_rules(
        with_lookup(placed, "order_item_product_id", products, "product_id", "known_product"),
        "order_item_id",
        {
            "line_order_unknown": F.col("known_order").isNull(),
            "line_product_unknown": F.col("known_product").isNull(),
            "line_amount_missing": ~F.coalesce(F.abs("order_item_subtotal") < float("inf"), F.lit(False)),
        },
    )
    no_price = ~F.coalesce(F.col("product_price").rlike(PRICE), F.lit(False))
    bad_products = broken_rules(products, "product_id", {"product_price_invalid": no_price})
    return bad_orders.union(bad_lines).union(bad_products)
