"""Streaming jobs over the order feed table, run until the whole feed has been consumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.plans.feed_jobs import ORDER_FEED_INGEST_SQL
from ordersmith.sources.catalog import read_table, table_path
from ordersmith.streaming import feed_stream as fs

# Reference SQL (DuckDB) for the jobs below, over views named after the tables.
ORDER_FEED_STREAM_STATUS_COUNTS_SQL = """
WITH g AS (
  SELECT feed_offset, arrived_at, value, string_split(value, ',') AS p FROM order_feed
), h AS (
  SELECT *, len(p) AS n, p[1] AS a, p[2] AS b, p[3] AS c, p[4] AS d FROM g
), t AS (
  SELECT *,
    CASE
      WHEN regexp_matches(b, '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(TRY_CAST(b AS DATE) AS TIMESTAMP)
      WHEN regexp_matches(b, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')
        THEN TRY_CAST(replace(b, 'T', ' ') AS TIMESTAMP)
    END AS ts
  FROM h WHERE n = 4
), v AS (
  SELECT DISTINCT value, CAST(ts AS DATE) AS order_day, replace(upper(trim(d)), ' ', '_') AS order_status
  FROM t
  WHERE regexp_matches(a, '^[0-9]+$') AND TRY_CAST(a AS BIGINT) IS NOT NULL AND ts IS NOT NULL
    AND (c = '' OR (regexp_matches(c, '^[0-9]+$') AND TRY_CAST(c AS BIGINT) IS NOT NULL))
    AND d <> ''
)
SELECT order_day, order_status, COUNT(*) AS messages FROM v GROUP BY order_day, order_status
"""


def _table_stream_path(root: str, name: str) -> str:
    """A table's Parquet path as a glob matching just that file or folder.

    File stream sources take directories or glob patterns; a glob also covers a table
    stored as one file.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run_to_end(*queries) -> None:
    """Let each query consume everything available, then stop it."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def order_feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The orders table kept up to date by streaming the whole feed in offset order."""
    store = fs.FeedStore(workspace.new_folder(spark, "order-feed-ingest-stream"))
    feed = fs.feed_file_stream(spark, _table_stream_path(root, "order_feed"))
    _run_to_end(*fs.start_orders_ingest(feed, store))
    return fs.current_orders(spark, store, read_table(spark, root, "retail_orders"))


def order_feed_stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per order day and status, counted by a stream over the whole feed."""
    store = fs.FeedStore(workspace.new_folder(spark, "order-feed-status-stream"))
    feed = fs.feed_file_stream(spark, _table_stream_path(root, "order_feed"))
    _run_to_end(fs.start_status_counts(feed, store))
    return fs.latest_counts(spark, store)


def orders_feed_log_compact(spark: SparkSession, root: str, fold_after: Sequence[int] | None = None) -> DataFrame:
    """The orders table after folding the streamed message log into it at the given feed offsets.

    The feed arrives in as many deliveries as there are folds, the last one with all that is left.  By
    default the first fold comes halfway.
    """
    feed = read_table(spark, root, "order_feed")
    orders = read_table(spark, root, "retail_orders")
    if fold_after is None:
        half = feed.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
        fold_after = [] if half is None else [half]
    store = fs.FeedStore(workspace.new_folder(spark, "order-feed-log"))
    arrivals = workspace.new_folder(spark, "order-feed-arrivals")
    offset, bounds = F.col("feed_offset"), sorted(fold_after)
    for after, until in zip([None, *bounds], [*bounds, None], strict=True):
        delivered = feed if after is None else feed.where(offset > after)
        delivered = delivered if until is None else delivered.where(offset <= until)
        delivered.write.mode("append").parquet(arrivals)
        _run_to_end(*fs.start_orders_ingest(fs.feed_file_stream(spark, arrivals), store))
        fs.fold_orders(spark, store, orders)
    return fs.folded_orders(spark, store)


# The streamed orders table equals the batch ingest of the same feed, with or without folds.
ORDER_FEED_STREAM_INGEST_SQL = ORDER_FEED_INGEST_SQL
ORDERS_FEED_LOG_COMPACT_SQL = ORDER_FEED_INGEST_SQL
