"""Reports over the product catalog, the book list and the shopper list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions.text import decimal_price, first_theme
from ordersmith.sources.catalog import read_table

# Reference SQL (DuckDB) for the reports below, over views named after the tables.
_PRICED = """
WITH p AS (
  SELECT *, TRY_CAST(trim(product_price) AS DECIMAL(38,10)) AS dprice FROM products
  WHERE TRY_CAST(trim(product_price) AS DECIMAL(38,10)) IS NOT NULL
)
"""
PRODUCTS_BY_PRICE_SQL = _PRICED + """
SELECT product_id, product_name, CAST(dprice AS DOUBLE) AS price FROM p ORDER BY dprice
"""
PRODUCTS_BY_CATEGORY_PRICE_SQL = _PRICED + """
SELECT product_category_id, product_id, product_name, CAST(dprice AS DOUBLE) AS price
FROM p ORDER BY product_category_id, dprice DESC
"""
TOP_PRICED_PRODUCTS_SQL = _PRICED + """
SELECT CAST(row_number() OVER (ORDER BY dprice DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, CAST(dprice AS DOUBLE) AS price
FROM p ORDER BY dprice DESC, product_id LIMIT 10
"""
PRODUCT_PRICE_RANK_IN_CATEGORY_SQL = _PRICED + """
SELECT product_id, product_category_id, CAST(dprice AS DOUBLE) AS price,
  CAST(rank() OVER w AS INTEGER) AS price_rank,
  CAST(dense_rank() OVER w AS INTEGER) AS price_dense_rank,
  CAST(row_number() OVER (PARTITION BY product_category_id ORDER BY dprice DESC, product_id)
       AS INTEGER) AS price_row_number
FROM p WINDOW w AS (PARTITION BY product_category_id ORDER BY dprice DESC)
"""

BOOKS_PER_AUTHOR_SQL = """
SELECT author, COUNT(*) AS book_count FROM (SELECT DISTINCT * FROM books) GROUP BY author
"""

BOOK_THEME_COUNTS_SQL = """
SELECT CASE
    WHEN contains(description, 'love') THEN 'Love_Theme'
    WHEN contains(description, 'hate') THEN 'Hate_Theme'
    WHEN contains(description, 'happy') THEN 'Happiness_Theme'
    WHEN contains(description, 'anger') THEN 'Anger_Theme'
    WHEN contains(description, 'horror') THEN 'Horror_Theme'
    WHEN contains(description, 'death') THEN 'Criminal_Theme'
    WHEN contains(description, 'detective') THEN 'Mystery_Theme'
    ELSE 'Other_Themes' END AS Themes,
  COUNT(*) AS count
FROM (SELECT DISTINCT * FROM books) GROUP BY Themes
"""

SHOPPER_NAME_TEXT_SQL = """
SELECT customer_id,
  trim(customer_fname, ' ') || ' ' || trim(customer_lname, ' ') AS full_name,
  upper(customer_fname) AS fname_upper,
  lower(customer_email) AS email_lower,
  customer_city || ', ' || customer_state AS city_state
FROM shoppers
"""


def priced_products(products: DataFrame) -> DataFrame:
    """Products whose price text is a decimal number, with that number as ``price_value``."""
    return products.withColumn("price_value", decimal_price("product_price")).where(
        F.col("price_value").isNotNull()
    )


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return priced_products(read_table(spark, root, "products"))


def products_by_price(spark: SparkSession, root: str, ascending: bool = True) -> DataFrame:
    """Products with a numeric price, sorted by price in the chosen direction."""
    p = _priced(spark, root)
    key = F.col("price_value").asc() if ascending else F.col("price_value").desc()
    return p.orderBy(key).select(
        "product_id", "product_name", F.col("price_value").cast("double").alias("price")
    )


def products_by_category_price(spark: SparkSession, root: str) -> DataFrame:
    """Products sorted by category ascending, then price descending."""
    p = _priced(spark, root)
    return p.orderBy(F.col("product_category_id").asc(), F.col("price_value").desc()).select(
        "product_category_id",
        "product_id",
        "product_name",
        F.col("price_value").cast("double").alias("price"),
    )


def top_priced_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive products (ties by product id), numbered from 1.

    The limit sits right above the sort, so Spark keeps only ``k`` rows per task
    (a take-ordered plan) instead of sorting the catalog.
    """
    order = [F.col("price_value").desc(), F.col("product_id").asc()]
    top = _priced(spark, root).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "product_id",
        "product_name",
        F.col("price_value").cast("double").alias("price"),
    )


def product_price_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Rank, dense rank and row number of each product by falling price within its category.

    The catalog does not grow with the order volume, so a category fits one window task.
    """
    p = _priced(spark, root)
    by_price = Window.partitionBy("product_category_id").orderBy(F.col("price_value").desc())
    by_price_id = Window.partitionBy("product_category_id").orderBy(
        F.col("price_value").desc(), F.col("product_id").asc()
    )
    return p.select(
        "product_id",
        "product_category_id",
        F.col("price_value").cast("double").alias("price"),
        F.rank().over(by_price).alias("price_rank"),
        F.dense_rank().over(by_price).alias("price_dense_rank"),
        F.row_number().over(by_price_id).alias("price_row_number"),
    )


def books_per_author(spark: SparkSession, root: str) -> DataFrame:
    """Number of different books per author, authors grouped exactly as stored."""
    books = read_table(spark, root, "books").select("book_id", "author").distinct()
    return books.groupBy("author").agg(F.count(F.lit(1)).alias("book_count"))


def book_theme_counts(spark: SparkSession, root: str) -> DataFrame:
    """Books per theme label; a book's label is the first theme word its description contains.

    The label is computed where the description is read, so repeated book rows are removed on
    (book id, label) and no description text crosses the shuffle.
    """
    books = read_table(spark, root, "books")
    labelled = books.select("book_id", first_theme("description").alias("Themes")).distinct()
    return labelled.groupBy("Themes").agg(F.count(F.lit(1)).alias("count"))


def shopper_name_text(spark: SparkSession, root: str) -> DataFrame:
    """Shopper text joined, trimmed (spaces only) and case-changed; a null part gives null."""
    s = read_table(spark, root, "shoppers")
    return s.select(
        "customer_id",
        F.concat(F.trim("customer_fname"), F.lit(" "), F.trim("customer_lname")).alias("full_name"),
        F.upper("customer_fname").alias("fname_upper"),
        F.lower("customer_email").alias("email_lower"),
        F.concat("customer_city", F.lit(", "), "customer_state").alias("city_state"),
    )
