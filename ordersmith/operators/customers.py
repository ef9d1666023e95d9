"""What customers do over time: whether they come back, and which of them are alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.functions.dates import leading_day

#: Starts tried until no segment is empty.
STARTS = 10


def monthly_retention(orders: DataFrame, customer: str = "order_customer_id", date: str = "order_date") -> DataFrame:
    """How many of the customers who first ordered in a month order again in each later one.

    Columns: first_month (its first day), months_later, customers, first_month_customers, share.
    Orders without a customer or a real date are left out.  A customer's months are gathered as a
    set before the shuffle, so one with very many orders is a single short row from each task.
    """
    day = leading_day(date)
    months = (
        orders.select(F.col(customer).alias("customer"), (12 * F.year(day) + F.month(day) - 1).alias("month"))
        .where("customer is not null and month is not null")
        .groupBy("customer")
        .agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    )
    counted = months.groupBy("first", "month").agg(F.count(F.lit(1)).alias("customers"))
    # all of them ordered in the first month, so no other month has more
    everyone = F.max("customers").over(Window.partitionBy("first"))
    first_day = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counted.select(
        first_day.alias("first_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"),
        "customers",
        everyone.alias("first_month_customers"),
        (F.col("customers") / everyone).alias("share"),
    )


def standardised(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """ln(1 + x) of each column with mean 0 and deviation 1; negative values count as 0."""
    logs = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in columns}
    spread = rows.agg(
        *(F.mean(x).alias(f"mean_{c}") for c, x in logs.items()),
        *(F.stddev_pop(x).alias(f"deviation_{c}") for c, x in logs.items()),
    ).first()
    return {
        c: (x - F.lit(spread[f"mean_{c}"])) / F.lit(spread[f"deviation_{c}"])
        if spread[f"deviation_{c}"]
        else F.lit(0.0)
        for c, x in logs.items()
    }


def segmented(rows: DataFrame, measures: Sequence[str], value: str, k: int = 4) -> DataFrame:
    """``rows`` with their ``segment``: 1 to ``k``, by falling mean of ``value``.

    Segments are clusters of the standardised measures.  There are fewer than ``k`` only if fewer
    rows than that differ in the measures.
    """
    scaled = {f"scaled_{c}": x for c, x in standardised(rows, measures).items()}
    points = workspace.saved(rows.withColumns(scaled), "segment-points")
    k = min(k, points.select(*scaled).distinct().limit(k).count())
    if k < 2:
        return points.select(*rows.columns, F.lit(1).alias("segment"))
    placed = VectorAssembler(inputCols=list(scaled), outputCol="point").transform(points)
    for seed in range(STARTS):
        model = KMeans(
            k=k, featuresCol="point", predictionCol="cluster", seed=seed, initSteps=5, maxIter=300, tol=1e-6
        ).fit(placed)
        if model.summary.k == k and all(model.summary.clusterSizes):
            break
    clusters = model.transform(placed)
    falling = clusters.groupBy("cluster").agg(F.avg(value).alias("mean")).orderBy(F.desc("mean"), "cluster").collect()
    segment = F.array_position(F.array(*(F.lit(x["cluster"]) for x in falling)), F.col("cluster"))
    return clusters.select(*rows.columns, segment.cast("int").alias("segment"))
