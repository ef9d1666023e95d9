"""Grouped selections and column statistics built from Spark's aggregate functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None
) -> DataFrame:
    """For each group of ``keys``, the whole row that sorts first by ``order``.

    Written as ``min`` over a struct whose leading fields are the sort keys, which Spark runs
    as a partial aggregate on the map side: a hot group reaches its reducer as one candidate
    row per map task instead of all its rows, and nothing is sorted.
    """
    cols = list(columns) if columns is not None else df.columns
    payload = [F.col(c) for c in cols if c not in keys]
    ranked = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *payload)
    best = df.groupBy(*keys).agg(F.min(ranked).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each numeric column.

    One aggregation pass computes every statistic of every column (partial aggregates on the
    map side), and the single result row is then turned into one row per column.  Unlike
    ``DataFrame.describe`` the statistics stay typed as doubles.
    """
    cols = list(columns) if columns is not None else df.columns
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.inline(rows))
