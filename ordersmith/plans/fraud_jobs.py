"""Fraud desk jobs over ``card_transactions`` (rows with ``txn_id % 5 = 0`` are held out)."""

from __future__ import annotations

import logging

from collections.abc import Mapping

from pyspark.ml.base import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import workspace
from ordersmith.operators import fraud
from ordersmith.operators.fraud_models import cost_sensitive_scores, decision_cost, select_model
from ordersmith.operators.velocity import trailing_totals
from ordersmith.sources.catalog import read_table

log = logging.getLogger(__name__)

# Reference SQL (DuckDB) for the jobs below, over views named after the tables.
FRAUD_CLASS_BALANCE_SQL = """
SELECT class, COUNT(*) AS txn_count, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM card_transactions GROUP BY class
"""
FRAUD_ELAPSED_TIME_SQL = """
SELECT txn_id, (epoch_us(txn_time) - (SELECT MIN(epoch_us(txn_time)) FROM card_transactions)) / 1e6
  AS time_seconds
FROM card_transactions
"""
FRAUD_COST_WEIGHTS_SQL = """
SELECT txn_id, class,
  CASE WHEN class = 1 AND amount IS NOT NULL THEN amount ELSE 5.0 END AS weight
FROM card_transactions
"""
FRAUD_PR_CURVE_SQL = """
WITH s AS (
  SELECT CAST(amount AS DOUBLE) AS threshold, COUNT(*) FILTER (WHERE class = 1) AS pos,
         COUNT(*) FILTER (WHERE class <> 1) AS neg
  FROM card_transactions WHERE amount IS NOT NULL GROUP BY 1
), c AS (
  SELECT threshold, SUM(pos) OVER (ORDER BY threshold DESC) AS tp,
         SUM(neg) OVER (ORDER BY threshold DESC) AS fp FROM s
), p AS (SELECT SUM(pos) AS n FROM s)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p.n > 0 THEN tp / p.n END AS recall, tp / (tp + fp) AS precision
FROM c, p
"""
FRAUD_AUPRC_SQL = """
WITH s AS (
  SELECT CAST(amount AS DOUBLE) AS threshold, COUNT(*) FILTER (WHERE class = 1) AS pos,
         COUNT(*) FILTER (WHERE class <> 1) AS neg
  FROM card_transactions WHERE amount IS NOT NULL GROUP BY 1
), c AS (
  SELECT threshold, SUM(pos) OVER (ORDER BY threshold DESC) AS tp,
         SUM(neg) OVER (ORDER BY threshold DESC) AS fp FROM s
), pts AS (
  SELECT tp, fp, tp / (tp + fp) AS prec,
         LAG(tp) OVER (ORDER BY threshold DESC) AS ptp,
         LAG(tp / (tp + fp)) OVER (ORDER BY threshold DESC) AS pprec
  FROM c
), p AS (SELECT SUM(pos) AS n FROM s)
SELECT CASE WHEN MAX(p.n) > 0 THEN
  SUM((tp - COALESCE(ptp, 0)) * (prec + COALESCE(pprec, prec)) / 2.0) / MAX(p.n) END AS auprc
FROM pts, p
"""


def _cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_transactions")


def fraud_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of fraudulent and genuine payments."""
    return fraud.class_balance(_cards(spark, root))


def fraud_elapsed_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between each payment and the first payment of the table."""
    cards = _cards(spark, root)
    return cards.select("txn_id", fraud.elapsed_seconds(cards).alias("time_seconds"))


def fraud_cost_weights(spark: SparkSession, root: str, review_cost: float = 5.0) -> DataFrame:
    """Each payment weighted by the cost of misjudging it."""
    return _cards(spark, root).select(
        "txn_id", "class", fraud.cost_weight(review_cost=review_cost).alias("weight")
    )


def fraud_pca_features(spark: SparkSession, root: str) -> DataFrame:
    """The 28 inputs projected on 28 principal components fitted on training payments."""
    return fraud.pca_features(_cards(spark, root))


def fraud_score(spark: SparkSession, root: str) -> DataFrame:
    """Held-out payments scored by a classifier trained on the other payments.

    The held-out area under the precision-recall curve is logged next to the held-out fraud
    share, the value a useless model would reach.
    """
    result = fraud.train_and_score(_cards(spark, root))
    scores = workspace.saved(result.scores, "fraud-scores")
    share = F.avg(F.col("class").cast("double"))
    area, share = fraud.auprc(scores, "score").crossJoin(scores.agg(share)).first()
    log.info("fraud model: held-out AUPRC %s, held-out fraud share %s", area, share)
    return scores


def fraud_pr_curve(spark: SparkSession, root: str, score: str = "amount") -> DataFrame:
    """Precision and recall at every distinct value of a score column."""
    return fraud.pr_curve(_cards(spark, root), score).drop("pos", "neg")


def fraud_auprc(spark: SparkSession, root: str, score: str = "amount") -> DataFrame:
    """Exact area under the precision-recall curve of a score column against the label."""
    return fraud.auprc(_cards(spark, root), score)


FRAUD_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(txn_time) AS INTEGER) AS hour_of_day, COUNT(*) AS txn_count,
  COUNT(*) FILTER (WHERE class = 1) AS fraud_count,
  COUNT(*) FILTER (WHERE class = 1) / COUNT(*) AS fraud_share,
  SUM(amount) FILTER (WHERE class = 1) AS fraud_amount, SUM(amount) AS amount
FROM card_transactions GROUP BY hour(txn_time)
"""


def fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Payments, frauds, fraud share and amounts per hour of day (UTC wall clock)."""
    return fraud.rate_by_hour(_cards(spark, root))


def fraud_cost_threshold(spark: SparkSession, root: str, review_cost: float = 5.0) -> DataFrame:
    """The score threshold of the held-out model scores with the lowest misjudgement cost."""
    cards = _cards(spark, root)
    scores = fraud.train_and_score(cards).scores
    held = scores.join(cards.select("txn_id", "amount"), "txn_id")
    return fraud.cost_threshold(held, review_cost=review_cost)


CARD_VELOCITY_FEATURES_SQL = """
WITH p AS (
  SELECT txn_id, card_id, txn_time,
    CASE WHEN isnan(amount) THEN NULL ELSE round(CAST(amount AS DECIMAL(38,18)), 2) END AS cents
  FROM card_transactions
)
SELECT a.txn_id,
  COUNT(b.txn_id) FILTER (WHERE b.txn_time >= a.txn_time - INTERVAL 1 HOUR) AS payments_1h,
  CAST(COALESCE(SUM(b.cents) FILTER (WHERE b.txn_time >= a.txn_time - INTERVAL 1 HOUR), 0) AS DOUBLE) AS amount_1h,
  COUNT(b.txn_id) AS payments_24h,
  CAST(COALESCE(SUM(b.cents), 0) AS DOUBLE) AS amount_24h
FROM p a LEFT JOIN p b ON a.card_id = b.card_id AND b.txn_time < a.txn_time
  AND b.txn_time >= a.txn_time - INTERVAL 24 HOUR
GROUP BY a.txn_id
"""


def card_velocity_features(
    spark: SparkSession, root: str, short_seconds: int = 3600, long_seconds: int = 86400
) -> DataFrame:
    """Per payment, how often and for how much its card was used in the hour and the day before.

    A card that is suddenly used very often is a common sign of fraud.
    """
    spans = {"1h": short_seconds, "24h": long_seconds}
    found = trailing_totals(_cards(spark, root), "txn_id", "card_id", "txn_time", "amount", spans)
    return found.withColumnsRenamed({f"count_{x}": f"payments_{x}" for x in spans})


def fraud_cost_sensitive_score(spark: SparkSession, root: str, review_cost: float = 5.0) -> DataFrame:
    """Held-out payments scored by a model of what misjudging them costs; flagged if worth a check.

    The held-out cost is logged beside the costs of checking nothing and everything, and the area
    under the precision-recall curve.
    """
    scored = cost_sensitive_scores(_cards(spark, root), review_cost)
    scored = workspace.saved(scored.select("txn_id", "class", "score", "flagged", "weight"), "cost-scores")
    cost, area = decision_cost(scored).first(), fraud.auprc(scored, "score").first()[0]
    log.info(
        "cost-sensitive fraud model: held-out cost %s (none checked %s, all checked %s), AUPRC %s", *cost, area
    )
    return scored.drop("weight")


def fraud_model_selection(
    spark: SparkSession, root: str, candidates: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Fraud classifiers compared by cross-validation, and the best one's held-out result."""
    columns = "model string, folds_judged int, mean_auprc double, chosen boolean, heldout_auprc double"
    return spark.createDataFrame(select_model(_cards(spark, root), candidates), columns)
