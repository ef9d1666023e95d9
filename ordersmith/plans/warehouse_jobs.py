"""Warehouse table jobs: delimited and width-limited loads, and the mutable residents table.

The residents table is ORC hashed by city into buckets (three by default).  Changes write a
new version and switch a view to it (see ``ordersmith.operators.warehouse``).  Every job
creates its tables under names unique to the call, so a job can be repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators import warehouse as wh
from ordersmith.operators.history import state_history
from ordersmith.sources import files as sources
from ordersmith.sources.catalog import RETAIL_ORDERS, read_table
from ordersmith.workspace import unique_name

# Reference SQL (DuckDB) for the jobs below, over views named after the tables.
RESIDENTS_SQL = "SELECT * FROM residents"
RESIDENTS_INSERT_SQL = """
SELECT * FROM residents
UNION ALL
SELECT sno, name, city FROM (SELECT DISTINCT * FROM resident_changes)
WHERE upper(trim(op)) = 'INSERT'
"""
RESIDENTS_UPDATE_SQL = """
SELECT sno, CASE WHEN sno = 1 THEN 'updated' ELSE name END AS name, city FROM residents
"""
RESIDENTS_DELETE_SQL = "SELECT * FROM residents WHERE NOT COALESCE(sno = 1, FALSE)"
RESIDENTS_APPLY_CHANGES_SQL = """
WITH c AS (
  SELECT change_id, upper(trim(op)) AS op, sno, name, city, changed_at
  FROM (SELECT DISTINCT * FROM resident_changes)
  WHERE upper(trim(op)) IN ('INSERT', 'UPDATE', 'DELETE')
), r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sno ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM c WHERE op IN ('INSERT', 'DELETE')) WHERE rn = 1
), u AS (
  SELECT c.* FROM c LEFT JOIN r ON c.sno = r.sno
  WHERE c.op = 'UPDATE' AND (r.sno IS NULL OR c.changed_at > r.changed_at
        OR (c.changed_at = r.changed_at AND c.change_id > r.change_id))
), un AS (
  SELECT sno, name FROM (
    SELECT sno, name, row_number() OVER (PARTITION BY sno ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM u WHERE name IS NOT NULL) WHERE rn = 1
), uc AS (
  SELECT sno, city FROM (
    SELECT sno, city, row_number() OVER (PARTITION BY sno ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM u WHERE city IS NOT NULL) WHERE rn = 1
), s AS (
  SELECT COALESCE(b.sno, r.sno) AS sno, b.sno IS NOT NULL AS present, r.op AS rop,
         CASE WHEN r.op = 'INSERT' THEN r.name ELSE b.name END AS name0,
         CASE WHEN r.op = 'INSERT' THEN r.city ELSE b.city END AS city0
  FROM residents b FULL JOIN r ON b.sno = r.sno
)
SELECT s.sno, COALESCE(un.name, s.name0) AS name, COALESCE(uc.city, s.city0) AS city
FROM s LEFT JOIN un ON un.sno = s.sno LEFT JOIN uc ON uc.sno = s.sno
WHERE CASE WHEN s.rop = 'INSERT' THEN TRUE WHEN s.rop = 'DELETE' THEN FALSE ELSE s.present END
"""
ORDERS_TABLE_LOAD_SQL = "SELECT * FROM retail_orders"

# Declared widths (characters) of the shopper table's text columns.
SHOPPER_WIDTHS = {
    "customer_fname": 45,
    "customer_lname": 45,
    "customer_email": 45,
    "customer_password": 45,
    "customer_street": 255,
    "customer_city": 45,
    "customer_state": 45,
    "customer_zipcode": 45,
}
SHOPPERS_TABLE_LOAD_SQL = (
    "SELECT customer_id, "
    + ", ".join(f"substr({c}, 1, {n}) AS {c}" for c, n in SHOPPER_WIDTHS.items())
    + " FROM shoppers"
)

RESIDENT_BUCKETS = 3


def load_delimited_table(
    spark: SparkSession, files: str, database: str, table: str, schema: str = RETAIL_ORDERS
) -> DataFrame:
    """Create ``database`` if missing and a typed comma-delimited table in it; append ``files``.

    The table stores RFC 4180 CSV with ``\\N`` for null; the files are read with the table's
    declared schema and appended.  Returns the table read back.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{table}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {qualified} ({schema}) USING csv
        OPTIONS (sep ',', quote '"', escape '"', nullValue '\\\\N', multiLine 'true', lineSep '\\n',
                 ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"""
    )
    sources.read_csv_declared(spark, files, schema).write.insertInto(qualified)
    return spark.table(qualified)


def load_with_widths(
    spark: SparkSession, rows: DataFrame, table: str, widths: Mapping[str, int]
) -> DataFrame:
    """Create a table whose text columns are ``VARCHAR(n)`` and load ``rows`` cut to width.

    Spark rejects an over-long ``VARCHAR`` value; like the source warehouse, longer values are
    cut to their first ``n`` characters (code points) instead.  Returns the table read back.
    """
    cols = []
    for f in rows.schema.fields:
        kind = f"VARCHAR({widths[f.name]})" if f.name in widths else f.dataType.simpleString()
        cols.append(f"`{f.name}` {kind}")
    spark.sql(f"CREATE TABLE {table} ({', '.join(cols)}) USING parquet")
    cut = rows.select(
        *[F.substring(c, 1, widths[c]).alias(c) if c in widths else F.col(c) for c in rows.columns]
    )
    cut.write.insertInto(table)
    return spark.table(table)


def shoppers_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers loaded into a table with declared text widths, longer values cut to width."""
    return load_with_widths(
        spark, read_table(spark, root, "shoppers"), unique_name("shoppers"), SHOPPER_WIDTHS
    )


def _new_residents(spark: SparkSession, root: str, buckets: int = RESIDENT_BUCKETS) -> tuple[str, str]:
    """A fresh residents table (view and first version) filled from the residents rows."""
    name = unique_name("residents")
    physical = wh.publish_version(spark, name, read_table(spark, root, "residents"), "city", buckets)
    return name, physical


def residents_bucketed_table(spark: SparkSession, root: str, buckets: int = RESIDENT_BUCKETS) -> DataFrame:
    """The residents written as ORC hashed by city into ``buckets`` buckets, read back."""
    name, _ = _new_residents(spark, root, buckets)
    return spark.table(name)


def residents_insert(spark: SparkSession, root: str) -> DataFrame:
    """The residents table after appending the inserted people of the change batch by name."""
    name, physical = _new_residents(spark, root)
    inserts = wh.normalised_changes(read_table(spark, root, "resident_changes")).where(
        F.col("op") == "INSERT"
    )
    wh.insert_by_name(spark, physical, inserts, ["sno", "name", "city"])
    return spark.table(name)


def residents_update(spark: SparkSession, root: str, sno: int = 1, new_name: str = "updated") -> DataFrame:
    """The residents table after setting ``new_name`` on rows whose sno equals ``sno``."""
    name, _ = _new_residents(spark, root)
    new_state = wh.updated(spark.table(name), F.col("sno") == sno, {"name": F.lit(new_name)})
    wh.publish_version(spark, name, new_state, "city", RESIDENT_BUCKETS)
    return spark.table(name)


def residents_delete(spark: SparkSession, root: str, sno: int = 1) -> DataFrame:
    """The residents table after removing rows whose sno equals ``sno``."""
    name, _ = _new_residents(spark, root)
    new_state = wh.deleted(spark.table(name), F.col("sno") == sno)
    wh.publish_version(spark, name, new_state, "city", RESIDENT_BUCKETS)
    return spark.table(name)


def residents_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The residents table after merging the whole change batch (inserts, updates, deletes)."""
    name, _ = _new_residents(spark, root)
    new_state = wh.apply_changes(spark.table(name), read_table(spark, root, "resident_changes"))
    wh.publish_version(spark, name, new_state, "city", RESIDENT_BUCKETS)
    return spark.table(name)


def residents_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each resident had, with the time from which and until which it held.

    The table as of any moment is the rows with valid_from (or null) up to it and valid_to after it.
    """
    return state_history(read_table(spark, root, "residents"), read_table(spark, root, "resident_changes"))


def residents_compact(spark: SparkSession, root: str, files_per_bucket: int = 1) -> DataFrame:
    """The residents table rewritten with at most ``files_per_bucket`` files in each bucket."""
    if files_per_bucket < 1:
        raise ValueError("files_per_bucket must be at least 1")
    name, _ = _new_residents(spark, root)
    rewritten = wh.compacted(spark.table(name), "city", RESIDENT_BUCKETS, files_per_bucket)
    wh.publish_version(spark, name, rewritten, "city", RESIDENT_BUCKETS)
    return spark.table(name)
