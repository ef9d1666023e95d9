"""Jobs that save results or tables as files and hand back what the files hold.

Every job writes into a new folder under the session's shared work folder
(``ordersmith.workspace``) and returns the files read back, so the returned rows are what a
downstream reader would see.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.functions.dates import month_text
from ordersmith.functions.money import as_double, two_decimals_text
from ordersmith.operators.revenue import revenue_per_order
from ordersmith.sinks import files as sinks
from ordersmith.sources import files as sources
from ordersmith.sources.catalog import RETAIL_ORDERS, read_table

# Reference SQL (DuckDB) for the jobs below, over views named after the tables.
REVENUE_PER_ORDER_SQL = """
SELECT order_item_order_id AS order_id,
  CAST(SUM(round(CAST(CAST(order_item_subtotal AS DOUBLE) AS DECIMAL(38,18)), 2)) AS DOUBLE)
    AS order_revenue
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_item_order_id
"""
ORDERS_AS_STORED_SQL = "SELECT * FROM retail_orders"
BOOK_RANKINGS_SQL = "SELECT author, title, rank, description FROM books"
ORDERS_BY_MONTH_SQL = "SELECT *, substr(order_date, 1, 7) AS order_month FROM retail_orders"

ORDER_FIELDS = ["order_id", "order_date", "order_customer_id", "order_status"]
REVENUE_SCHEMA = "order_id BIGINT, order_revenue DOUBLE"


def revenue_lines(lines: DataFrame) -> DataFrame:
    """Revenue per order id as text lines ``<id>\\t<revenue with two decimals>`` (empty if null)."""
    per_order = revenue_per_order(lines)
    return per_order.select(
        F.concat_ws(
            "\t",
            F.col("order_id").cast("string"),
            F.coalesce(two_decimals_text("revenue"), F.lit("")),
        ).alias("value")
    )


@dataclass(frozen=True)
class SavedText:
    plain: str
    compressed: str


def save_revenue_text(spark: SparkSession, lines: DataFrame, folder: str) -> SavedText:
    """Write revenue per order as tab-separated text, then a Snappy-compressed copy of it.

    The copy is made from the written text, so the aggregation runs once.
    """
    saved = SavedText(f"{folder}/plain", f"{folder}/snappy")
    sinks.write_text_lines(revenue_lines(lines), saved.plain)
    sinks.write_text_lines(sources.read_text_lines(spark, saved.plain), saved.compressed, "snappy")
    return saved


def read_revenue_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse tab-separated revenue lines back into ``order_id`` and ``order_revenue``."""
    return (
        spark.read.schema(REVENUE_SCHEMA)
        .option("sep", "\t")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def revenue_per_order_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order id saved as tab-separated text (plain and Snappy), read back."""
    saved = save_revenue_text(
        spark, read_table(spark, root, "order_lines"), workspace.new_folder(spark, "revenue-tsv")
    )
    return read_revenue_text(spark, saved.plain)


def revenue_per_order_json(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per order id saved as JSON lines (``order_id``, ``order_revenue``), read back."""
    per_order = revenue_per_order(read_table(spark, root, "order_lines")).select(
        "order_id", as_double(F.col("revenue")).alias("order_revenue")
    )
    path = workspace.new_folder(spark, "revenue-json")
    sinks.write_json_lines(per_order, path)
    return sources.read_json_lines(spark, path, REVENUE_SCHEMA)


@dataclass(frozen=True)
class CsvReads:
    """The three ways of reading the same orders CSV back."""

    positional: DataFrame
    declared: DataFrame
    inferred: DataFrame


def csv_round_trip(spark: SparkSession, orders: DataFrame, folder: str) -> CsvReads:
    """Write orders as headerless and as headed CSV; read them back three ways."""
    plain, headed = f"{folder}/plain", f"{folder}/headed"
    sinks.write_csv(orders, plain, header=False)
    sinks.write_csv(orders, headed, header=True)
    return CsvReads(
        positional=sources.read_csv_positional(spark, plain, ORDER_FIELDS),
        declared=sources.read_csv_declared(spark, plain, RETAIL_ORDERS),
        inferred=sources.read_csv_inferred(spark, headed),
    )


def orders_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Orders written as CSV and read back with the declared schema (values and nulls kept)."""
    reads = csv_round_trip(
        spark, read_table(spark, root, "retail_orders"), workspace.new_folder(spark, "orders-csv")
    )
    return reads.declared


# Layout of fixed-width order lines: 1-based start, width and type of each field.
ORDER_FIXED_WIDTH = [
    sources.FixedField("order_id", 1, 20, "bigint"),
    sources.FixedField("order_date", 21, 19, "string"),
    sources.FixedField("order_customer_id", 40, 20, "bigint"),
    sources.FixedField("order_status", 60, 20, "string"),
]


def fixed_width_orders(spark: SparkSession, path: str) -> DataFrame:
    """Fixed-width order lines at ``path`` cut into typed order fields."""
    return sources.read_fixed_width(spark, path, ORDER_FIXED_WIDTH)


def price_labels(
    spark: SparkSession, catalog_csv: str, threshold: float | Decimal = 1000
) -> DataFrame:
    """Labels ``name|price`` of products priced above ``threshold``, ordered by price.

    The catalog is a headed CSV read with inferred types and queried through a named view;
    prices that are not numbers are left out; the price keeps exactly two decimals.
    """
    view = workspace.unique_name("catalog")
    sources.read_csv_inferred(spark, catalog_csv).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT concat(product_name, '|', CAST(price AS STRING)) AS mix
        FROM (SELECT product_name, TRY_CAST(CAST(product_price AS STRING) AS DECIMAL(18,2)) AS price
              FROM {view})
        WHERE price > :threshold
        ORDER BY price
        """,
        args={"threshold": Decimal(str(threshold))},
    )


def label_price(mix_col: str = "mix"):
    """The price written after the last ``|`` of a label, as a decimal (for ordering)."""
    return F.substring_index(F.col(mix_col), "|", -1).try_cast("decimal(18,2)")


def product_price_labels_orc(
    spark: SparkSession, catalog_csv: str, threshold: float | Decimal = 1000
) -> DataFrame:
    """Price labels saved as zlib-compressed ORC, read back in price order."""
    path = workspace.new_folder(spark, "price-labels-orc")
    sinks.write_orc(price_labels(spark, catalog_csv, threshold), path, compression="zlib")
    return sources.read_orc(spark, path, "mix STRING").orderBy(label_price())


def book_rankings_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Author, title, rank and description of every book saved as Parquet, read back."""
    books = read_table(spark, root, "books").select("author", "title", "rank", "description")
    path = workspace.new_folder(spark, "book-rankings")
    sinks.write_parquet(books, path)
    return sources.read_parquet(spark, path, "author STRING, title STRING, rank INT, description STRING")


def orders_avro_export(spark: SparkSession, root: str) -> DataFrame:
    """Order headers written as Avro files and read back (a clear error where Avro is absent)."""
    path = workspace.new_folder(spark, "orders-avro")
    sinks.write_avro(spark, read_table(spark, root, "retail_orders"), path)
    return sinks.read_avro(spark, path, RETAIL_ORDERS)


def orders_partitioned_by_month(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Orders written to one folder per order month, replacing only months present; read back.

    Without ``target`` a new empty folder is used.
    """
    path = target or workspace.new_folder(spark, "orders-by-month")
    orders = read_table(spark, root, "retail_orders").withColumn(
        "order_month", month_text("order_date")
    )
    sinks.write_month_partitions(orders, path, "order_month")
    return sources.read_parquet(spark, path, RETAIL_ORDERS + ", order_month STRING").select(
        *ORDER_FIELDS, "order_month"
    )
