"""Card fraud: features, class balance, cost weights, a classifier and precision-recall.

The model part uses MLlib estimators fitted on training rows only; every statistic they
need (means, deviations, covariance, gradients) is a distributed aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions.dates import epoch_micros
from ordersmith.functions.money import cents_sum
from ordersmith.functions.money import cents
from ordersmith.operators.running import running_totals_descending
from ordersmith.sources.catalog import CARD_FEATURES


def held_out(col: str = "txn_id", modulus: int = 5) -> Column:
    """Rows kept out of fitting: ids divisible by ``modulus``."""
    return (F.col(col) % modulus) == 0


def class_balance(cards: DataFrame, label: str = "class") -> DataFrame:
    """Count and share of each class; the share's denominator is the sum of the few counts."""
    counts = cards.groupBy(label).agg(F.count(F.lit(1)).alias("txn_count"))
    everything = Window.partitionBy()
    return counts.select(
        label, "txn_count", (F.col("txn_count") / F.sum("txn_count").over(everything)).alias("share")
    )


def elapsed_seconds(cards: DataFrame, time_col: str = "txn_time", origin: DataFrame | None = None) -> Column:
    """Seconds (microseconds kept) since the earliest ``time_col`` of ``origin`` (default: ``cards``).

    The earliest time is a scalar subquery: one small aggregate, no join.
    """
    source = cards if origin is None else origin
    first = source.agg(F.min(epoch_micros(time_col))).scalar()
    return (epoch_micros(time_col) - first) / F.lit(1_000_000.0)


def cost_weight(label: str = "class", amount: str = "amount", review_cost: float = 5.0) -> Column:
    """Cost of misjudging a payment: its amount for a fraud, the review cost otherwise."""
    return (
        F.when((F.col(label) == 1) & F.col(amount).isNotNull(), F.col(amount).cast("double"))
        .otherwise(F.lit(float(review_cost)))
    )


def pca_features(cards: DataFrame, k: int = 28, features: list[str] = CARD_FEATURES) -> DataFrame:
    """``txn_id`` and ``pc1..pck``: inputs standardised with training statistics and projected on
    the principal axes of the standardised training rows (falling variance)."""
    train = cards.where(~held_out())
    stages = [
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True),
        PCA(k=k, inputCol="_std", outputCol="_pcs"),
    ]
    model = Pipeline(stages=stages).fit(train)
    projected = model.transform(cards).select("txn_id", vector_to_array("_pcs").alias("_a"))
    return projected.select("txn_id", *[F.col("_a")[i].alias(f"pc{i + 1}") for i in range(k)])


@dataclass(frozen=True)
class ScoredHoldout:
    """Held-out scores, the fitted model, and the held-out area under the PR curve (lazy)."""

    scores: DataFrame
    model: PipelineModel

    @property
    def held_out_auprc(self) -> DataFrame:
        return auprc(self.scores, "score")

    @property
    def held_out_fraud_share(self) -> DataFrame:
        return self.scores.agg(F.avg(F.col("class").cast("double")).alias("fraud_share"))


def train_and_score(cards: DataFrame, label: str = "class") -> ScoredHoldout:
    """Fit a class-weighted logistic regression on training rows and score the held-out rows.

    Inputs: v1..v28, amount (missing amounts take the training median) and seconds since the
    first training payment.  Each class weighs in proportion to the inverse of its training
    frequency, so the rare fraud class is not ignored.  Scaling, imputation and weights are
    all fitted on training rows only.
    """
    train_rows = cards.where(~held_out())
    data = cards.withColumn("elapsed", elapsed_seconds(cards, origin=train_rows)).withColumn(
        "amount_in", F.col("amount").cast("double")
    )
    train = data.where(~held_out())
    n = F.count(F.lit(1))
    pos = F.sum(F.col(label))
    w_pos = train.agg(n / (2.0 * F.greatest(pos, F.lit(1)))).scalar()
    w_neg = train.agg(n / (2.0 * F.greatest(n - pos, F.lit(1)))).scalar()
    weighted = train.withColumn(
        "_w", F.when(F.col(label) == 1, w_pos).otherwise(w_neg)
    ).withColumn("_label", F.col(label).cast("double"))
    stages = [
        Imputer(inputCols=["amount_in"], outputCols=["amount_filled"], strategy="median"),
        VectorAssembler(inputCols=[*CARD_FEATURES, "amount_filled", "elapsed"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="_x", labelCol="_label", weightCol="_w", maxIter=100, regParam=1e-3,
            probabilityCol="_p", rawPredictionCol="_raw_pred", predictionCol="_pred",
        ),
    ]
    model = Pipeline(stages=stages).fit(weighted)
    scored = model.transform(data.where(held_out())).select(
        "txn_id", label, vector_to_array("_p")[1].alias("score")
    )
    return ScoredHoldout(scored, model)


def pr_curve(scored: DataFrame, score: str, label: str = "class", ranges: int | None = None) -> DataFrame:
    """Precision and recall at every distinct score threshold (rows with null score left out).

    Columns: threshold, tp, fp, recall, precision, plus the threshold's own positives and
    negatives (``pos``, ``neg``).  Counts per distinct score come from a partial aggregate; the
    counts above each threshold from :func:`running_totals_descending`.
    """
    per_score = (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )
    positives = scored.where(F.col(score).isNotNull()).agg(F.count_if(F.col(label) == 1)).scalar()
    cum = running_totals_descending(per_score, "threshold", ["pos", "neg"], ranges=ranges)
    return cum.select(
        "threshold",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.try_divide(F.col("cum_pos"), F.when(positives > 0, positives)).alias("recall"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        "pos",
        "neg",
    )


def auprc(scored: DataFrame, score: str, label: str = "class") -> DataFrame:
    """Exact area under the precision-recall curve (trapezoids, starting at recall 0 with the
    first threshold's precision); one row, null when there is no positive.

    Each threshold's trapezoid needs the previous point, which is its own point minus its own
    counts, so the area is one more aggregate over the curve, with no ordered pass.
    """
    curve = pr_curve(scored, score, label)
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(F.col("precision"))
    positives = F.max(F.col("tp"))
    area = F.sum((F.col("pos") * (F.col("precision") + prev_precision)) / F.lit(2.0))
    return curve.agg(F.when(positives > 0, area / positives).alias("auprc"))


def rate_by_hour(cards: DataFrame, time_col: str = "txn_time", label: str = "class") -> DataFrame:
    """Per hour of day: payments, frauds, fraud share, fraud amount and total amount."""
    is_fraud = F.col(label) == 1
    return cards.groupBy(F.hour(time_col).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(is_fraud).alias("fraud_count"),
        (F.count_if(is_fraud) / F.count(F.lit(1))).alias("fraud_share"),
        cents_sum(F.when(is_fraud, F.col("amount"))).cast("double").alias("fraud_amount"),
        cents_sum("amount").cast("double").alias("amount"),
    )


def cost_threshold(
    scored: DataFrame,
    score: str = "score",
    label: str = "class",
    amount: str = "amount",
    review_cost: float = 5.0,
) -> DataFrame:
    """The score threshold with the lowest cost of misjudged payments, as one row.

    Flagging every payment that scores at least the threshold costs ``review_cost`` for each
    flagged genuine payment and, for each fraud left unflagged, its amount (the review cost when
    the amount is missing).  Candidate thresholds are the distinct scores; costs are exact
    cents.  Columns: threshold, expected_cost, false_alarms, caught_frauds, missed_frauds.
    """
    review = cents(F.lit(float(review_cost)))
    is_fraud = F.col(label) == 1
    fraud_cost = F.when(is_fraud, F.coalesce(cents(F.col(amount)), review))
    rows = scored.where(F.col(score).isNotNull())
    per_score = rows.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(~is_fraud).alias("neg"),
        F.count_if(is_fraud).alias("pos"),
        F.coalesce(F.sum(fraud_cost), cents(F.lit(0))).alias("fraud_cost"),
    )
    all_frauds = rows.agg(F.count_if(is_fraud).alias("n")).scalar()
    all_fraud_cost = rows.agg(F.coalesce(F.sum(fraud_cost), cents(F.lit(0))).alias("c")).scalar()
    cum = running_totals_descending(per_score, "threshold", ["neg", "pos", "fraud_cost"])
    cost = review * F.col("cum_neg") + (all_fraud_cost - F.col("cum_fraud_cost"))
    return (
        cum.select(
            "threshold",
            cost.cast("double").alias("expected_cost"),
            F.col("cum_neg").alias("false_alarms"),
            F.col("cum_pos").alias("caught_frauds"),
            (all_frauds - F.col("cum_pos")).alias("missed_frauds"),
        )
        .orderBy(F.col("expected_cost").asc(), F.col("threshold").desc())
        .limit(1)
    )
