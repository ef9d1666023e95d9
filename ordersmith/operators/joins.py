"""Joins between order headers, order lines and shoppers.

All joins are equi-joins on one key.  Spark picks the strategy: a broadcast hash join when
adaptive execution measures one side as small at run time, otherwise a sort-merge join whose
skewed partitions adaptive execution splits.  Nothing here forces a broadcast.

Adaptive execution splits a hot key on both sides of an inner join but only on the preserved
side of an outer join, and never in a full outer join.  Outer joins whose other side may hold
a hot key (an order with a third of all lines, a guest account with many orders) are therefore
written as an inner join plus the unmatched rows, found by an anti join against that side's
distinct keys: the distinct is a partial aggregate, so a hot key shrinks to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.dates import checked_month, month_text


def unmatched(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is on no row of ``right`` (null keys never match).

    The right keys are de-duplicated first, so a hot right key costs one row per map task.
    """
    keys = right.select(F.col(right_key).alias("_match_key")).distinct()
    return left.join(keys, left[left_key] == keys["_match_key"], "left_anti")


def _padded(rows: DataFrame, missing: DataFrame) -> DataFrame:
    """``rows`` with null columns standing for every column of ``missing``."""
    return rows.select(
        *rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing.schema.fields]
    )


def outer_join(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str, how: str
) -> DataFrame:
    """``left`` joined to ``right`` on one key, for ``how`` in inner, left, right or full.

    Same rows as the SQL join of that kind, built from an inner join (hot keys splittable on
    both sides) and anti joins for the rows that find no partner.  Column names of the two
    sides must differ.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    columns = [*left.columns, *right.columns]
    parts = [matched.select(*columns)]
    if how in ("left", "full"):
        parts.append(_padded(unmatched(left, left_key, right, right_key), right).select(*columns))
    if how in ("right", "full"):
        lone = unmatched(right, right_key, left, left_key)
        parts.append(
            lone.select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields], *right.columns
            ).select(*columns)
        )
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join kind {how!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_with_lines(orders: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """``orders`` joined to ``lines`` on order_id = order_item_order_id, as SQL joins make rows."""
    return outer_join(orders, "order_id", lines, "order_item_order_id", how)


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order rows whose id is on no line (an anti join; repeated order rows stay repeated)."""
    return unmatched(orders, "order_id", lines, "order_item_order_id")


def customers_without_orders(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Shopper rows whose id is the customer of no given order (null customers match nobody)."""
    return unmatched(shoppers, "customer_id", orders, "order_customer_id")


def join_row_counts(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Row counts of the inner and the left join of shoppers to orders, without building them.

    Orders are first counted per customer (a partial aggregate, so a guest account holding a
    large share of orders reduces to one row per map task); the left join then meets one row
    per customer on each side.
    """
    per_customer = (
        orders.where(F.col("order_customer_id").isNotNull())
        .groupBy("order_customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = shoppers.select("customer_id").join(
        per_customer, F.col("customer_id") == F.col("order_customer_id"), "left"
    )
    inner = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return joined.agg(
        inner.alias("inner_rows"),
        (inner + F.count(F.when(F.col("n").isNull(), 1))).cast("bigint").alias("left_rows"),
    )


def orders_in_months(orders: DataFrame, months: list[str]) -> DataFrame:
    """Order ids placed in one of ``months`` ('YYYY-MM'), one row per (order, month)."""
    cond = None
    for m in months:
        c = F.col("order_date").startswith(checked_month(m))
        cond = c if cond is None else (cond | c)
    return (
        orders.where(cond)
        .select("order_id", month_text("order_date").alias("month"))
        .dropDuplicates(["order_id"])
    )


def lines_of_months(orders: DataFrame, lines: DataFrame, months: list[str]) -> DataFrame:
    """Each line whose order was placed in one of ``months``, tagged with that month.

    A line appears once however often its order row repeats (orders are reduced to one row
    per id first); repeated line rows stay repeated.
    """
    placed = orders_in_months(orders, months)
    return lines.join(placed, lines["order_item_order_id"] == placed["order_id"], "inner").drop(
        "order_id"
    )
