"""Declared schemas of the shop tables and a reader that enforces them.

Reading with a declared schema (rather than trusting each file footer) pins column types
across files, lets Spark prune columns and push filters into the Parquet scan, and fails
fast when a file drifts from its declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_ORDERS = (
    "order_id BIGINT, order_date STRING, order_customer_id BIGINT, order_status STRING"
)
ORDER_LINES = (
    "order_item_id BIGINT, order_item_order_id BIGINT, order_item_product_id BIGINT, "
    "order_item_quantity INT, order_item_subtotal FLOAT, order_item_product_price FLOAT"
)
ORDER_FEED = "feed_offset BIGINT, arrived_at TIMESTAMP_NTZ, value STRING"
SHOPPERS = (
    "customer_id BIGINT, customer_fname STRING, customer_lname STRING, customer_email STRING, "
    "customer_password STRING, customer_street STRING, customer_city STRING, "
    "customer_state STRING, customer_zipcode STRING"
)
PRODUCTS = (
    "product_id BIGINT, product_category_id INT, product_name STRING, "
    "product_description STRING, product_price STRING, product_image STRING"
)
BOOKS = (
    "book_id BIGINT, author STRING, title STRING, rank INT, price DOUBLE, "
    "description STRING, publisher STRING, published_date STRING"
)
RESIDENTS = "sno BIGINT, name STRING, city STRING"
RESIDENT_CHANGES = (
    "change_id BIGINT, op STRING, sno BIGINT, name STRING, city STRING, changed_at TIMESTAMP_NTZ"
)
CARD_FEATURES = [f"v{i}" for i in range(1, 29)]
CARD_TRANSACTIONS = (
    "txn_id BIGINT, card_id BIGINT, txn_time TIMESTAMP_NTZ, "
    + ", ".join(f"{c} DOUBLE" for c in CARD_FEATURES)
    + ", amount DOUBLE, class INT"
)

SCHEMAS = {
    "retail_orders": RETAIL_ORDERS,
    "order_lines": ORDER_LINES,
    "order_feed": ORDER_FEED,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "books": BOOKS,
    "residents": RESIDENTS,
    "resident_changes": RESIDENT_CHANGES,
    "card_transactions": CARD_TRANSACTIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
