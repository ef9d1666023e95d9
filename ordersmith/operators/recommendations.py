"""Products that a customer is likely to buy next.

A product's score is the share of customers who bought it, raised by what the customer's own
purchases say: how much more often than by chance orders with those also hold the product.  Candidates are
as many of the most popular products as are sure to leave enough that are new to the customer, and
those that go with what the customer bought and could score as high.  So the work grows with the purchases, not with
customers times products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.operators.baskets import pairs_together

#: Orders that must hold a pair of products before it says something.
PAIR_ORDERS = 3
#: Orders that each pair is taken to have by chance in addition, so that rare ones count less.
DAMPING = 2
#: Products that go best with a product.
COMPANIONS = 20
#: By how much sums of gains may differ with the order in which they are added.
ROUNDING = 1e-9


def companions(purchases: DataFrame) -> DataFrame:
    """For each product those most often bought with it: product_id, other_id, gain."""
    pairs = pairs_together(purchases, "order_id", "product_id", PAIR_ORDERS).where("lift > 1")
    by_chance = F.col("orders_together") / F.col("lift")
    gain = (F.col("orders_together") - by_chance) / (by_chance + DAMPING)

    def seen_from(one: str, other: str) -> DataFrame:
        return pairs.select(
            F.col(f"item_{one}").alias("product_id"), F.col(f"item_{other}").alias("other_id"), gain.alias("gain")
        )

    best = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("gain"), "other_id"))
    both = seen_from("a", "b").union(seen_from("b", "a"))
    return both.withColumn("place", best).where(F.col("place") <= COMPANIONS).drop("place")


def recommend(purchases: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products for each customer, best first: customer_id, rank, product_id, score.

    ``purchases`` has the columns customer_id, order_id and product_id, without nulls; repeated rows
    change nothing.  Products that the customer has are never recommended; a customer who lacks
    fewer than ``k`` gets all of these.
    """
    bought = workspace.saved(purchases.select("customer_id", "product_id").distinct(), "bought")
    owners = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("owners"))
    # one row per product of the catalogue
    place = F.row_number().over(Window.orderBy(F.desc("owners"), "product_id"))
    popular = workspace.saved(owners.withColumn("place", place), "popular-products")
    enough = F.least(F.col("own") + k, F.lit(popular.count())).cast("int")
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("own")).withColumn("enough", enough)
    top = popular.where(F.col("place") <= customers.agg(F.max("enough")).scalar())
    well_known = (
        customers.select("customer_id", F.explode(F.sequence(F.lit(1), "enough")).alias("place"))
        .join(top, "place")
        .select("customer_id", "product_id", "owners", F.lit(0.0).alias("gain"))
    )
    # k new products have at least as many owners as the last well-known one, so what can't reach it is no candidate
    least = top.select(F.col("place").alias("enough"), F.col("owners").alias("least"))
    to_other = Window.partitionBy("other_id")
    fitting_products = (
        companions(purchases)
        .join(popular.select(F.col("product_id").alias("other_id"), "owners"), "other_id")
        .withColumn("most", F.max("gain").over(to_other))
        .withColumn("total", F.sum("gain").over(to_other))
    )
    reach = F.col("owners") * (1 + F.least(F.col("most"), F.col("total") / F.col("own"))) * (1 + ROUNDING)
    fitting = (
        bought.join(customers.join(least, "enough"), "customer_id")
        .join(fitting_products, "product_id")
        .where(reach >= F.col("least"))
        .select("customer_id", F.col("other_id").alias("product_id"), "owners", (F.col("gain") / F.col("own")).alias("gain"))
    )
    new = (
        well_known.union(fitting)
        .repartition("customer_id", "product_id")  # few rows share a pair before they meet here
        .groupBy("customer_id", "product_id")
        .agg(F.max("owners").alias("owners"), F.sum("gain").alias("gain"))
        .join(bought, ["customer_id", "product_id"], "left_anti")
    )
    score = F.col("owners") / F.lit(customers.count()) * (1 + F.col("gain"))
    scored = new.select("customer_id", "product_id", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "product_id", "score")


def hit_shares(recommended: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """How often recommended products, and all that could have been, were bought afterwards.

    One row: recommended_bought and possible_bought, both shares.
    """
    pair = ["customer_id", "product_id"]
    known, later = workspace.saved(before.select(*pair).distinct(), "known"), after.select(*pair).distinct()
    new = (
        later.join(known, pair, "left_anti")
        .join(known.select("customer_id").distinct(), "customer_id", "left_semi")
        .join(known.select("product_id").distinct(), "product_id", "left_semi")
    )
    hits = recommended.join(later, pair, "left_semi").agg(F.count(F.lit(1))).scalar()

    def different(column: str):
        return known.select(column).distinct().agg(F.count(F.lit(1))).scalar()

    possible = different("customer_id") * different("product_id") - known.agg(F.count(F.lit(1))).scalar()
    return new.agg(F.count(F.lit(1)).alias("found")).select(
        F.try_divide(hits, recommended.agg(F.count(F.lit(1))).scalar()).alias("recommended_bought"),
        F.try_divide("found", possible).alias("possible_bought"),
    )
