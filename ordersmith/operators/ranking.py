"""Row numbers within groups that stay parallel when one group is huge.

A window ``row_number() over (partition by g order by ...)`` sorts each group inside one task.
Groups up to ``hot_rows`` rows are ranked that way.  Rows of larger groups are cut into ranges
of the (group, sort key) order; each (group, range) is numbered in its own task and offset by
the row counts of the same group's earlier ranges, a table with one row per (hot group, range).

Building the frame runs one aggregation job (rows per group) that returns the hot groups and
their sizes: at most ``total rows / hot_rows`` of them, and at most ``max_hot_groups`` are
taken as a list (beyond that the groups are matched with a join instead).  Without hot groups
the plain window is returned.  The cut points come from a sample chosen by a hash of the row
(not at random), sorted and strided inside one scalar subquery, so a row's range number is a
pure function of the row: every branch and every retry of the plan agrees on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordersmith.operators.running import cuts_up_to, range_count


def _number(df: DataFrame, window: WindowSpec, out: str) -> DataFrame:
    return df.withColumn(out, F.row_number().over(window))


def _number_once(df: DataFrame, window: WindowSpec, out: str) -> DataFrame:
    """Copies are neighbours in the window and share a rank, which is the row number of the first."""
    ranked = df.select(
        "*",
        F.dense_rank().over(window).alias(out),
        (F.rank().over(window) == F.row_number().over(window)).alias("_first"),
    )
    return ranked.where("_first").drop("_first")


def row_number_within(
    df: DataFrame,
    group: str,
    keys: Sequence[Column],
    out: str = "position",
    hot_rows: int | None = 100_000,
    ranges: int | None = None,
    sample_per_range: int = 100,
    max_hot_groups: int = 10_000,
    drop_copies: bool = False,
) -> DataFrame:
    """``df`` with ``out``: 1-based position of each row within its ``group``.

    Rows are ordered by ``keys`` ascending (nulls first); express a descending or nulls-last
    order through the keys themselves (a negated value, a null flag before it).  With
    ``hot_rows=None`` every group is numbered by the plain window (no hot-group handling).
    ``ranges`` is by default the session's number of shuffle partitions.

    With ``drop_copies``, rows that repeat exactly are kept and numbered once, as after a
    ``distinct`` but without moving the rows for it.  ``group`` and ``keys`` must then differ
    between different rows.
    """
    ranges = ranges or range_count(df)
    order = [k.asc_nulls_first() for k in keys]
    plain = Window.partitionBy(group).orderBy(*order)
    number = _number_once if drop_copies else _number
    if hot_rows is None:
        return number(df, plain, out)
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_group_rows"))
    # rows without a group are always numbered by the plain window
    hot_sizes = sizes.where(F.col(group).isNotNull() & (F.col("_group_rows") > hot_rows))
    found = hot_sizes.limit(max_hot_groups + 1).collect()
    if not found:
        return number(df, plain, out)

    if len(found) <= max_hot_groups:
        is_hot = F.col(group).isin([r[0] for r in found])
        normal = df.where(F.col(group).isNull() | ~is_hot)
        hot = df.where(is_hot)
        stride = F.lit(max(1, sum(r[1] for r in found) // (ranges * sample_per_range)))
    else:
        sized = df.join(sizes, group, "left")
        normal = sized.where(F.coalesce("_group_rows", F.lit(0)) <= hot_rows).drop("_group_rows")
        hot = sized.where(F.col("_group_rows") > hot_rows).drop("_group_rows")
        every = F.greatest(F.lit(1), F.floor(F.sum("_group_rows") / F.lit(ranges * sample_per_range)))
        stride = hot_sizes.agg(every.cast("bigint")).scalar()
    ranked = number(normal, plain, out)
    if drop_copies:
        hot = hot.distinct()

    key = F.struct(F.col(group), *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    # Keep about `sample_per_range` rows per range, picked by a hash of the row itself.
    picked = hot.where(F.pmod(F.xxhash64(*df.columns), stride) == 0)
    sample = F.sort_array(F.collect_list(key))
    size = F.size(sample)
    # The scalar subquery returns only the ranges - 1 cut points (strided through the sorted
    # sample); it is referenced once, and every row then makes that many comparisons.
    cut_points = picked.agg(
        F.array(
            *[
                F.try_element_at(sample, (F.floor(size * F.lit(i) / F.lit(ranges)) + 1).cast("int"))
                for i in range(1, ranges)
            ]
        )
    ).scalar()
    cuts = [F.try_element_at("_cuts", F.lit(i)) for i in range(1, ranges)]
    tagged = hot.withColumn("_cuts", cut_points).withColumn("_range", cuts_up_to(cuts, key)).drop("_cuts")

    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(group, "_range")
        .agg(F.count(F.lit(1)).alias("_range_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_range_rows").over(earlier), F.lit(0)))
        .drop("_range_rows")
    )
    hot_ranked = (
        local.join(offsets, [group, "_range"])
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_range", "_local", "_offset")
    )
    return ranked.unionByName(hot_ranked)
