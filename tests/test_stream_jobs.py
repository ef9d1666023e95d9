"""Streaming over the feed: equal to the batch ingest, in any batch sizes and across restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordersmith.plans import stream_jobs
from ordersmith.sources.catalog import RETAIL_ORDERS, read_table
from ordersmith.streaming import feed_stream as fs
from tests.oracle import assert_same_rows


def _chunk_feed(spark, tables, folder, chunks):
    """Write the feed as ``chunks`` files of consecutive offset ranges, oldest first."""
    feed = read_table(spark, tables, "order_feed")
    hi = feed.agg(F.max("feed_offset")).first()[0] + 1
    step = hi // chunks + 1
    paths = []
    for i in range(chunks):
        part = feed.where((F.col("feed_offset") >= i * step) & (F.col("feed_offset") < (i + 1) * step))
        path = f"{folder}/chunk={i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_status_counts(spark, tables):
    df = stream_jobs.order_feed_stream_status_counts(spark, tables)
    assert_same_rows(df, tables, stream_jobs.ORDER_FEED_STREAM_STATUS_COUNTS_SQL)


def test_status_counts_across_restarts(spark, tables):
    src = tempfile.mkdtemp(prefix="feed-chunks-")
    staged = tempfile.mkdtemp(prefix="feed-live-")
    chunk_paths = _chunk_feed(spark, tables, src, 4)
    store = fs.FeedStore(tempfile.mkdtemp(prefix="feed-counts-") + "/s")

    def run(upto):
        for i, p in enumerate(chunk_paths[:upto]):
            spark.read.parquet(p).coalesce(1).write.mode("ignore").parquet(f"{staged}/c{i:03d}")
        q = fs.start_status_counts(fs.feed_file_stream(spark, f"{staged}/*"), store)
        q.processAllAvailable()
        q.stop()

    run(1)
    run(3)
    run(4)
    run(4)
    assert_same_rows(fs.latest_counts(spark, store), tables, stream_jobs.ORDER_FEED_STREAM_STATUS_COUNTS_SQL)


def test_last_listed_version_counts(spark):
    # Made-up counts for the test: batch 1 is published twice (a replay), and one folder isn't listed.
    store = fs.FeedStore(tempfile.mkdtemp(prefix="versions-") + "/s")
    assert fs.latest_counts(spark, store).count() == 0
    counts = spark.sql("SELECT DATE'2014-01-01' AS order_day, 'CLOSED' AS order_status, 1L AS messages")
    twice = counts.withColumn("messages", F.lit(2).cast("long"))
    for df, batch in ((counts, 0), (twice, 1), (twice, 1)):
        fs.publish_version(df, store.counts, batch)
    counts.write.parquet(f"{store.counts}/version-zzz")
    assert [r.messages for r in fs.latest_counts(spark, store).collect()] == [2]


def _status_after(spark, deliveries, compact):
    """Status of order 1 after files of made-up (offset, minute, status) messages, one a batch."""
    live = tempfile.mkdtemp(prefix="deliveries-")
    store = fs.FeedStore(tempfile.mkdtemp(prefix="deliveries-store-") + "/s")
    orders = fs.no_rows(spark, RETAIL_ORDERS)
    assert not fs.compact_log(spark, store)
    for i, rows in enumerate(deliveries):
        values = ", ".join(f"({offset}L, {minute}, '{status}')" for offset, minute, status in rows)
        feed = spark.sql(f"SELECT * FROM VALUES {values} AS t(feed_offset, minute, status)").selectExpr(
            "feed_offset",
            "make_timestamp_ntz(2014, 1, 1, 0, minute, 0) AS arrived_at",
            "concat('1,2014-01-01,5,', status) AS value",
        )
        feed.coalesce(1).write.parquet(f"{live}/f{i}")
        queries = fs.start_orders_ingest(fs.feed_file_stream(spark, f"{live}/*"), store)
        for q in queries:
            q.processAllAvailable()
            q.stop()
        if compact:
            assert fs.compact_log(spark, store)
    return [r.order_status for r in fs.current_orders(spark, store, orders).collect()]


@pytest.mark.parametrize("compact", [False, True])
def test_redelivered_message_does_not_win(spark, compact):
    first, second, again = (1, 1, "PENDING"), (2, 2, "COMPLETE"), (3, 3, "PENDING")
    assert _status_after(spark, [[first, second], [again]], compact) == ["COMPLETE"]
    assert _status_after(spark, [[again], [first, second]], compact) == ["COMPLETE"]


def test_ingest_keeps_no_state(spark, tables):
    store = fs.FeedStore(tempfile.mkdtemp(prefix="stateless-") + "/s")
    queries = fs.start_orders_ingest(fs.feed_file_stream(spark, f"{tables}/order_feed*"), store)
    for q in queries:
        q.processAllAvailable()
        assert q.lastProgress["stateOperators"] == []
        q.stop()
