"""Calendar values derived from order dates.

Every expression works on ``date`` or ``timestamp_ntz`` values built by the strict parsers in
``ordersmith.functions.dates``, so no result depends on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions.dates import (
    epoch_seconds,
    leading_day,
    parse_wall_time,
    wall_time_from_epoch,
    wall_time_text,
)
from ordersmith.sources.catalog import read_table

# Reference SQL (DuckDB) for the reports below, over views named after the tables.
_DAY = """CASE WHEN regexp_matches(substr(order_date, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
          THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END"""
_TS = """CASE
    WHEN regexp_matches(order_date, '^\\d{4}-\\d{2}-\\d{2}$')
      THEN CAST(TRY_CAST(order_date AS DATE) AS TIMESTAMP)
    WHEN regexp_matches(order_date, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
      THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP)
  END"""

ORDER_DATE_INT_KEYS_SQL = f"""
SELECT order_id, order_date,
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key
FROM (SELECT *, {_DAY} AS d FROM retail_orders)
"""

ORDER_CALENDAR_FIELDS_SQL = f"""
SELECT order_id, d AS order_day,
  CAST(d + INTERVAL 7 DAY AS DATE) AS week_later,
  CAST(d - INTERVAL 7 DAY AS DATE) AS week_earlier,
  strftime(d, '%d-%m-%Y') AS day_text,
  CAST(day(d) AS INTEGER) AS day_of_month,
  CAST(month(d) AS INTEGER) AS month,
  CAST(minute(ts) AS INTEGER) AS minute,
  CAST(date_trunc('month', d) AS DATE) AS month_start,
  CAST(date_trunc('year', d) AS DATE) AS year_start,
  CAST(date_diff('day', d, DATE '2014-07-31') AS INTEGER) AS days_to_ref,
  round(date_diff('month', date_trunc('month', d), DATE '2014-07-01')
        + CASE WHEN d = last_day(d) AND DATE '2014-07-31' = last_day(DATE '2014-07-31') THEN 0
               ELSE (day(DATE '2014-07-31') - day(d)) / 31.0 END, 8) AS months_to_ref,
  CAST(d + (8 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS next_monday
FROM (SELECT *, {_DAY} AS d, {_TS} AS ts FROM retail_orders)
"""

ORDER_AGE_DAYS_SQL = f"""
SELECT order_id, d AS order_day, CAST(now() AT TIME ZONE 'UTC' AS DATE) AS run_date,
  CAST(date_diff('day', d, CAST(now() AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS age_days
FROM (SELECT *, {_DAY} AS d FROM retail_orders)
"""

ORDER_EPOCH_SECONDS_SQL = f"""
SELECT order_id, ts AS order_ts, CAST(floor(epoch(ts)) AS BIGINT) AS epoch_seconds,
  strftime(ts, '%Y-%m-%d %H:%M:%S') AS epoch_text, ts AS epoch_ts
FROM (SELECT *, {_TS} AS ts FROM retail_orders)
"""

ORDER_TIME_ZONES_SQL = f"""
WITH t AS (SELECT order_id, {_TS} AS ts FROM retail_orders),
u AS (
  SELECT *, CAST(timezone('UTC', timezone('America/New_York', ts)) AS TIMESTAMP) AS later_utc FROM t
)
SELECT order_id, ts AS order_ts,
  CAST(timezone('America/New_York', timezone('UTC', ts)) AS TIMESTAMP) AS local_ts,
  CASE WHEN CAST(timezone('America/New_York', timezone('UTC', later_utc - INTERVAL 1 HOUR)) AS TIMESTAMP) = ts
       THEN later_utc - INTERVAL 1 HOUR ELSE later_utc END AS utc_ts
FROM u
"""


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_orders")


def order_date_int_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order date text turned into an integer day key ``yyyyMMdd`` (null for bad dates)."""
    day = leading_day("order_date")
    return _orders(spark, root).select(
        "order_id",
        "order_date",
        (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).alias("date_key"),
    )


def order_calendar_fields(spark: SparkSession, root: str, ref_day: str = "2014-07-31") -> DataFrame:
    """Shifts, parts, text, truncations and distances derived from each order's date."""
    day = leading_day("order_date")
    ts = parse_wall_time("order_date")
    ref = F.lit(ref_day).cast("date")
    return (
        _orders(spark, root)
        .select("order_id", day.alias("order_day"), ts.alias("order_ts"))
        .select(
            "order_id",
            "order_day",
            F.date_add("order_day", 7).alias("week_later"),
            F.date_sub("order_day", 7).alias("week_earlier"),
            F.date_format("order_day", "dd-MM-yyyy").alias("day_text"),
            F.dayofmonth("order_day").alias("day_of_month"),
            F.month("order_day").alias("month"),
            F.minute("order_ts").alias("minute"),
            F.trunc("order_day", "month").alias("month_start"),
            F.trunc("order_day", "year").alias("year_start"),
            F.datediff(ref, "order_day").alias("days_to_ref"),
            F.months_between(ref, "order_day", roundOff=True).alias("months_to_ref"),
            F.next_day("order_day", "Mon").alias("next_monday"),
        )
    )


def order_age_days(spark: SparkSession, root: str) -> DataFrame:
    """Each order stamped with the run's UTC date and its age in days."""
    utc_now = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")
    )
    run_date = F.to_date(utc_now)
    day = leading_day("order_date")
    return _orders(spark, root).select(
        "order_id",
        day.alias("order_day"),
        run_date.alias("run_date"),
        F.datediff(run_date, day).alias("age_days"),
    )


def order_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Order times to epoch seconds, and back to UTC text and UTC wall-clock time."""
    ts = parse_wall_time("order_date")
    back = wall_time_from_epoch("epoch_seconds")
    return (
        _orders(spark, root)
        .select("order_id", ts.alias("order_ts"))
        .withColumn("epoch_seconds", epoch_seconds("order_ts"))
        .select(
            "order_id",
            "order_ts",
            "epoch_seconds",
            wall_time_text(back).alias("epoch_text"),
            back.alias("epoch_ts"),
        )
    )


def order_time_zones(spark: SparkSession, root: str, zone: str = "America/New_York") -> DataFrame:
    """Order times (UTC wall clock) shifted to ``zone``'s wall clock, and the reverse."""
    ts = parse_wall_time("order_date")
    return (
        _orders(spark, root)
        .select("order_id", ts.alias("order_ts"))
        .select(
            "order_id",
            "order_ts",
            F.convert_timezone(F.lit("UTC"), F.lit(zone), "order_ts").alias("local_ts"),
            F.convert_timezone(F.lit(zone), F.lit("UTC"), "order_ts").alias("utc_ts"),
        )
    )
