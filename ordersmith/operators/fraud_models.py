"""Fraud classifiers that weigh payments by their cost, and the choice among several of them.

A model is one pipeline with all that it learns from the data: the fill value for missing amounts,
the scaling and the classifier.  It is fitted as a whole on the rows it may learn from.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions.dates import epoch_micros
from ordersmith.operators.fraud import auprc, cost_weight, held_out
from ordersmith.sources.catalog import CARD_FEATURES

FOLDS = 5
FEATURES, LABEL, WEIGHT = "features", "label", "weight"


def logistic(ridge: float = 1e-3, lasso_share: float = 0.0) -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=ridge, elasticNetParam=lasso_share, maxIter=100)


def default_candidates() -> dict[str, Estimator]:
    return {"logistic_few_inputs": logistic(0.01, 1.0), "logistic_ridge": logistic()}


def fit_and_score(train: DataFrame, judged: DataFrame, classifier: Estimator) -> DataFrame:
    """Fit on ``train`` (with a column ``weight``) and add ``score`` to the rows of ``judged``.

    Inputs are v1..v28, the amount and the seconds since the first payment of ``train``.
    """
    first = train.agg(F.min(epoch_micros("txn_time"))).first()[0]

    def inputs(cards: DataFrame) -> DataFrame:
        elapsed = (epoch_micros("txn_time") - F.lit(first)) / 1e6
        return cards.withColumns({"elapsed": elapsed, "paid": F.col("amount").cast("double")})

    own = classifier.copy(
        {
            classifier.getParam("featuresCol"): FEATURES,
            classifier.getParam("labelCol"): LABEL,
            classifier.getParam("weightCol"): WEIGHT,
        }
    )
    stages = [
        Imputer(inputCols=["paid"], outputCols=["paid_filled"], strategy="median"),
        VectorAssembler(inputCols=[*CARD_FEATURES, "paid_filled", "elapsed"], outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol=FEATURES, withMean=True, withStd=True),
        own,
    ]
    labelled = inputs(train).withColumn(LABEL, F.col("class").cast("double"))
    scored = Pipeline(stages=stages).fit(labelled).transform(inputs(judged))
    return scored.select(*judged.columns, vector_to_array("probability")[1].alias("score"))


def cost_sensitive_scores(cards: DataFrame, review_cost: float = 5.0) -> DataFrame:
    """Held-out payments with the score of a classifier that was trained on costs.

    A training payment's error counts by what misjudging it costs, so 0.5 is the score from which
    checking a payment is worth it.  Only the weights' proportions matter, and payments of weight 0
    are left out altogether.  Adds weight, score and flagged to the columns of ``cards``.
    """
    weighted = cards.withColumn(WEIGHT, cost_weight(amount="amount", review_cost=review_cost))
    train = weighted.where(~held_out() & (F.col(WEIGHT) > 0))
    scored = fit_and_score(train, weighted.where(held_out()), logistic())
    return scored.withColumn("flagged", F.col("score") >= 0.5)


def decision_cost(scored: DataFrame) -> DataFrame:
    """One row: what the flags cost, and what flagging no payment or every payment would."""
    fraud = F.col("class") == 1

    def cost(wrong: Column) -> Column:
        return F.coalesce(F.sum(F.when(wrong, F.col(WEIGHT))), F.lit(0.0))

    return scored.agg(
        cost(fraud != F.col("flagged")).alias("cost"), cost(fraud).alias("none_flagged"), cost(~fraud).alias("all_flagged")
    )


def select_model(cards: DataFrame, candidates: Mapping[str, Estimator] | None = None) -> list[tuple]:
    """Compare classifiers over four folds and judge the best one on held-out payments.

    Payments fall into five parts by ``txn_id``; part 0 is held out.  Each candidate is fitted on
    three of the other parts and judged on the fourth by its area under the precision-recall curve,
    if that part and the other three hold frauds.  Returns per candidate its name, the number of
    folds judged, their mean area, whether it was chosen (highest mean, then first name), and for
    the chosen one its area on the held-out part after a fit on all four.
    """
    candidates = candidates or default_candidates()
    weighted = cards.withColumn(WEIGHT, F.lit(1.0)).withColumn("fold", F.pmod("txn_id", F.lit(FOLDS)))
    frauds = dict(weighted.where("class = 1").groupBy("fold").count().collect())
    learning = weighted.where("fold <> 0")

    def area(train: DataFrame, judged: DataFrame, classifier: Estimator) -> float:
        scored = fit_and_score(train, judged, classifier).select("class", "score").persist()
        try:
            return auprc(scored, "score").first()[0]
        finally:
            scored.unpersist()

    known = sum(n for fold, n in frauds.items() if fold)
    folds = [i for i in range(1, FOLDS) if 0 < frauds.get(i, 0) < known]
    means = {}
    for name, classifier in candidates.items():
        areas = [area(learning.where(F.col("fold") != i), learning.where(F.col("fold") == i), classifier) for i in folds]
        means[name] = sum(areas) / len(areas) if areas else None
    best = min(means, key=lambda x: (means[x] is None, -(means[x] or 0), x))
    final = area(learning, weighted.where("fold = 0"), candidates[best]) if frauds.get(0) and known else None
    return [(x, len(folds), means[x], x == best, final if x == best else None) for x in candidates]
