"""How much a key was used in the time before each event, for example a card before a payment.

The number and amount of a key's events before a moment is a running total.  The events of a span
are the difference of two: one at the event, one a span earlier.  Running totals are taken in time
blocks, each in its own task, and the totals of a key's earlier blocks are added, so that one key
with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions.dates import epoch_micros
from ordersmith.functions.money import cents

MICROS = 1_000_000


def whole_cents(amount: str) -> Column:
    """The amount in cents, rounded half away from zero; 0 for a null or NaN."""
    value = F.col(amount)
    known = F.when(~F.isnan(value), value)
    return F.coalesce((cents(known) * 100).cast("long"), F.lit(0).cast("long"))


def trailing_totals(
    events: DataFrame,
    event_id: str,
    key: str,
    time: str,
    amount: str,
    spans: Mapping[str, int],
    block_seconds: int = 600,
) -> DataFrame:
    """For each event the number and exact amount of its key's events in the time before it.

    ``spans`` gives each span's seconds by the suffix of its columns ``count_<suffix>`` and
    ``amount_<suffix>``.  An event counts if it is earlier by more than nothing and at most the
    span.  ``event_id`` is unique; ``key`` and ``time`` are not null.
    """
    at = epoch_micros(time)
    used = (
        events.groupBy(F.col(key).alias("key"), at.alias("at"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(whole_cents(amount)).alias("cents"))
        .select("key", "at", "n", "cents", F.lit(None).cast("string").alias("suffix"), F.lit(None).alias("id"))
    )
    # each event asks for two totals per span: up to itself, less those before the span
    moments = F.explode(
        F.array(
            F.struct(F.lit("").alias("suffix"), at.alias("at")),
            *(F.struct(F.lit(s).alias("suffix"), (at - n * MICROS).alias("at")) for s, n in spans.items()),
        )
    )
    asked = events.select(F.col(key).alias("key"), F.col(event_id).alias("id"), moments.alias("m")).select(
        "key", "m.at", F.lit(0).alias("n"), F.lit(0).alias("cents"), "m.suffix", "id"
    )
    points = used.unionByName(asked).withColumn("block", F.floor(F.col("at") / (block_seconds * MICROS)))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        points.groupBy("key", "block")
        .agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
        .select(
            "key",
            "block",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
            F.coalesce(F.sum("cents").over(earlier), F.lit(0)).alias("cents_before"),
        )
    )
    # a question comes before what happened at the same moment
    inside = (
        Window.partitionBy("key", "block")
        .orderBy("at", F.col("suffix").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        points.withColumns({"n": F.sum("n").over(inside), "cents": F.sum("cents").over(inside)})
        .where(F.col("suffix").isNotNull())
        .join(offsets, ["key", "block"])
        .select("id", "suffix", (F.col("n") + F.col("n_before")).alias("n"), (F.col("cents") + F.col("cents_before")).alias("cents"))
    )

    def within(suffix: str, value: str) -> Column:
        return F.sum(F.when(F.col("suffix") == "", F.col(value)).when(F.col("suffix") == suffix, -F.col(value)))

    columns = []
    for suffix in spans:
        columns += [
            within(suffix, "n").alias(f"count_{suffix}"),
            (within(suffix, "cents").cast("decimal(20,0)") / 100).cast("double").alias(f"amount_{suffix}"),
        ]
    return totals.groupBy(F.col("id").alias(event_id)).agg(*columns)
