"""Running totals over a global order, computed in parallel.

A running total over one global order (for example true and false positives above each score
threshold) is usually written as a window without ``partitionBy``, which moves every row into
one task.  Here the keys are first cut into ranges at approximate quantiles; each range
computes its own running totals in its own task, and the totals of all earlier ranges are
added from a table with one row per range, small enough to broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_count(df: DataFrame) -> int:
    """As many ranges as the session shuffles data into, which is set to fit the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cuts_up_to(cuts: Sequence[Column], key: Column, lo: int = 0, hi: int | None = None) -> Column:
    """How many of the sorted ``cuts`` are <= ``key``, as nested ``CASE`` expressions that test
    about log2(len(cuts)) cut points per row (a missing cut point counts as above every key)."""
    hi = len(cuts) if hi is None else hi
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(cuts[mid - 1] <= key, cuts_up_to(cuts, key, mid, hi)).otherwise(cuts_up_to(cuts, key, lo, mid - 1))


def running_totals_descending(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    ranges: int | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """``df`` with ``cum_<c>``: the sum of ``c`` over all rows whose ``key`` is >= this row's.

    ``key`` must be unique per row (aggregate to one row per key first) and not null.  ``ranges``
    is by default the session's number of shuffle partitions.
    """
    ranges = ranges or range_count(df)
    probs = [i / ranges for i in range(1, ranges)]
    # Cut points as a scalar subquery: computed once and shipped to every task as a value.
    quantiles = F.percentile_approx(key, probs, accuracy) if probs else F.array()
    bounds = df.agg(quantiles).scalar()
    # Range 0 holds the largest keys.
    cuts = [F.try_element_at("_bounds", F.lit(i)) for i in range(1, ranges)]
    range_number = F.lit(len(cuts)) - cuts_up_to(cuts, F.col(key))
    ranged = df.withColumn("_bounds", bounds).withColumn("_range", range_number).drop("_bounds")
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns]
    )
    inside = Window.partitionBy("_range").orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in columns])
    return local.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in columns]
    )
