"""Things that are bought together: counts of pairs over the orders that hold both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith import workspace

#: An order of more different items than this is paired in parts, each part a task's work.
PART_ITEMS = 500


def pairs_together(lines: DataFrame, order: str, item: str, min_orders: int = 2) -> DataFrame:
    """Pairs of items that at least ``min_orders`` orders hold, with their shares and lift.

    Columns: item_a (the smaller), item_b, orders_together, share_of_a, share_of_b and lift, how
    many times more often the pair occurs than two independent items would.  An order is a set:
    repeated lines don't matter.  Each order's items are gathered once, and pairs are made from that row.
    Of large orders, items in too few orders to be in a pair that counts are left out first.
    """
    baskets = workspace.saved(
        lines.groupBy(F.col(order).alias("order")).agg(F.collect_set(item).alias("items")), "baskets"
    )
    found = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    frequent = found.where(F.col("orders") >= min_orders)
    large = F.size("items") > PART_ITEMS
    usual = (
        baskets.where(~large & F.col("order").isNotNull())
        .select("items", F.explode("items").alias("item_a"))
        .select("item_a", F.explode("items").alias("item_b"))
    )
    kept = baskets.where(large).select("order", F.explode("items").alias("item")).join(frequent, "item", "semi")
    parts = kept.groupBy("order").agg(F.ceil(F.count(F.lit(1)) / PART_ITEMS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = kept.join(parts, "order").withColumn("part", own)
    # every part of an order meets every other one, under a key of its own
    first = dealt.select("order", F.col("item").alias("item_a"), F.col("part").alias("part_a"), each.alias("part_b"))
    second = dealt.select("order", F.col("item").alias("item_b"), F.col("part").alias("part_b"), each.alias("part_a"))
    together = (
        usual.union(first.join(second, ["order", "part_a", "part_b"]).select("item_a", "item_b"))
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )

    def totals(side: str) -> DataFrame:
        return frequent.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))

    def times(a: str, b: Column) -> Column:
        return F.col(a).cast("double") * b

    all_orders = baskets.agg(F.count("order")).scalar()
    return (
        together.join(totals("a"), "item_a")
        .join(totals("b"), "item_b")
        .select(
            "item_a",
            "item_b",
            "orders_together",
            (F.col("orders_together") / F.col("orders_a")).alias("share_of_a"),
            (F.col("orders_together") / F.col("orders_b")).alias("share_of_b"),
            (times("orders_together", all_orders) / times("orders_a", F.col("orders_b"))).alias("lift"),
        )
    )
