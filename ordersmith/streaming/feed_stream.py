"""Structured Streaming over the raw order feed.

The feed (``feed_offset``, ``arrived_at``, ``value``) is read in micro-batches of any size and in
any order: a Kafka topic in production, or Parquet files.

Ingest.  Valid messages and malformed lines are appended to two logs through Spark's own Parquet
sink, which commits each micro-batch exactly once.  The ingest keeps no state: reading the log
takes the earliest copy of each message text and the latest message of each order, so the orders
table is what the batch ingest computes from the same feed, whatever order messages came in.

:func:`fold_orders` writes the orders table with every message logged so far as a new version.
:func:`compact_log` writes the earliest copies of all logged texts as a new base.  The log is
partitioned by the day of writing, and later reads take the base and only the days from the
base's last one on.  A row in both counts once, as any redelivery does.

Status counting drops repeated texts with ``dropDuplicates`` (state in the checkpoint) and
keeps a running count per order day and status; messages arriving days late still update
their day.  Each batch publishes the complete (small) result as a new version.

Versions (bases, orders and counts) are new folders.  One counts once a row that names it is appended to
the list of versions, so a job that stops halfway leaves the previous version in force.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordersmith.functions.text import standard_status
from ordersmith.operators.feed import first_deliveries, latest_per_order, upsert_orders
from ordersmith.sources.catalog import ORDER_FEED, RETAIL_ORDERS
from ordersmith.sources.feed import parse_feed

MESSAGE_SCHEMA = (
    "feed_offset BIGINT, arrived_at TIMESTAMP_NTZ, order_id BIGINT, order_ts TIMESTAMP_NTZ, "
    "order_customer_id BIGINT, order_status STRING, order_date STRING, value STRING"
)
LOG_SCHEMA = f"{MESSAGE_SCHEMA}, logged_on DATE"
QUARANTINE_SCHEMA = "feed_offset BIGINT, arrived_at TIMESTAMP_NTZ, value STRING, reason STRING"
COUNT_SCHEMA = "order_day DATE, order_status STRING, messages BIGINT"
VERSION_SCHEMA = "position BIGINT, folder STRING"


@dataclass(frozen=True)
class FeedStore:
    """Folders of one streaming job: checkpoint, message log, quarantine, bases and counts."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def bases(self) -> str:
        return f"{self.root}/bases"


def feed_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet feed files under ``path`` as a stream; all new files at once unless limited."""
    reader = spark.readStream.schema(ORDER_FEED)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
    return spark.range(0).select(*columns)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows under ``path``, none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)


def publish_version(df: DataFrame, path: str, position: int) -> None:
    """Write ``df`` to a new folder under ``path``, then list it as the version at ``position``."""
    folder = f"{path}/version-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    named = (F.lit(position).cast("long").alias("position"), F.lit(folder).alias("folder"))
    df.sparkSession.range(1).select(*named).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Position and folder of the last listed version; those at one position are equally good."""
    versions = read_log(spark, f"{path}/versions", VERSION_SCHEMA)
    last = versions.agg(F.max(F.struct("position", "folder")).alias("last")).first()["last"]
    return None if last is None else (last["position"], last["folder"])


def start_orders_ingest(feed: DataFrame, store: FeedStore) -> list[StreamingQuery]:
    """Start appending valid messages to the log and malformed lines to the quarantine."""
    parsed = parse_feed(feed)
    log = (
        parsed.valid.withColumn("logged_on", F.current_date())
        .writeStream.format("parquet")
        .partitionBy("logged_on")
        .option("checkpointLocation", f"{store.checkpoint}/messages")
        .start(store.messages)
    )
    quarantine = (
        parsed.quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{store.checkpoint}/quarantine")
        .start(store.quarantine)
    )
    return [log, quarantine]


def logged_messages(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Each logged message text once, at its earliest arrival."""
    log = read_log(spark, store.messages, LOG_SCHEMA)
    base = latest_version(spark, store.bases)
    if base is not None:
        day, folder = base
        recent = log.where(F.col("logged_on") >= F.date_from_unix_date(F.lit(day))).drop("logged_on")
        return first_deliveries(recent.unionByName(spark.read.schema(MESSAGE_SCHEMA).parquet(folder)))
    return first_deliveries(log.drop("logged_on"))


def current_orders(spark: SparkSession, store: FeedStore, orders: DataFrame) -> DataFrame:
    """The stored orders upserted with all messages logged so far."""
    return upsert_orders(orders, latest_per_order(logged_messages(spark, store)))


def compact_log(spark: SparkSession, store: FeedStore) -> bool:
    """Write the earliest copies of all logged texts as a new base; False if nothing is logged.

    Micro-batches are logged one after another, so one that commits meanwhile is logged on the
    last day found here or later, and reads still take it from the log.
    """
    log = read_log(spark, store.messages, LOG_SCHEMA)
    last_day = log.agg(F.unix_date(F.max("logged_on"))).first()[0]
    if last_day is None:
        return False
    publish_version(logged_messages(spark, store), store.bases, last_day)
    return True


def fold_orders(spark: SparkSession, store: FeedStore, orders: DataFrame) -> None:
    """Write ``orders`` with every message logged so far as the next version of the orders table.

    Readers keep the old version until the new one is complete.  The earliest copy of each message
    text stays in the log's base, so a copy that is delivered after a fold counts as it would have
    without one, and a fold that stops halfway is simply done again.
    """
    compact_log(spark, store)
    last = latest_version(spark, store.orders)
    publish_version(current_orders(spark, store, orders), store.orders, last[0] + 1 if last else 0)


def folded_orders(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The orders table as the last fold left it."""
    last = latest_version(spark, store.orders)
    return no_rows(spark, RETAIL_ORDERS) if last is None else spark.read.schema(RETAIL_ORDERS).parquet(last[1])


def status_counts_stream(feed: DataFrame) -> DataFrame:
    """Running count of messages per order day and standard status, each text counted once."""
    valid = parse_feed(feed).valid
    return (
        valid.dropDuplicates(["value"])
        .groupBy(
            F.to_date("order_ts").alias("order_day"),
            standard_status("order_status").alias("order_status"),
        )
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def start_status_counts(feed: DataFrame, store: FeedStore) -> StreamingQuery:
    """Start the counting stream; each batch publishes the complete result."""
    return (
        status_counts_stream(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: publish_version(df, store.counts, batch_id))
        .option("checkpointLocation", f"{store.checkpoint}/counts")
        .start()
    )


def latest_counts(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The counts published by the last committed batch."""
    last = latest_version(spark, store.counts)
    return no_rows(spark, COUNT_SCHEMA) if last is None else spark.read.schema(COUNT_SCHEMA).parquet(last[1])
