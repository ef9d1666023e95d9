"""Fraud jobs: SQL comparisons, worked examples, model laws and planted-data quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.operators import fraud
from ordersmith.plans import fraud_jobs as fj
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "fn,sql",
    [
        (fj.fraud_class_balance, fj.FRAUD_CLASS_BALANCE_SQL),
        (fj.fraud_elapsed_time, fj.FRAUD_ELAPSED_TIME_SQL),
        (fj.fraud_cost_weights, fj.FRAUD_COST_WEIGHTS_SQL),
        (fj.fraud_pr_curve, fj.FRAUD_PR_CURVE_SQL),
        (fj.fraud_auprc, fj.FRAUD_AUPRC_SQL),
        (fj.fraud_rate_by_hour, fj.FRAUD_RATE_BY_HOUR_SQL),
    ],
)
def test_fraud_job_matches_sql(spark, tables, fn, sql):
    assert_same_rows(fn(spark, tables), tables, sql)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "s double, class int")


def test_auprc_worked_examples(spark):
    a = fraud.auprc(_scored(spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)]), "s").first()[0]
    b = fraud.auprc(_scored(spark, [(0.9, 1), (0.9, 0), (0.7, 1), (0.1, 0)]), "s").first()[0]
    assert round(a, 6) == 0.791667
    assert round(b, 6) == 0.541667
    none = fraud.auprc(_scored(spark, [(0.9, 0), (None, 1)]), "s").first()[0]
    assert none is None


def test_running_totals_span_many_ranges(spark):
    rng = np.random.default_rng(7)
    rows = [(float(x), int(y)) for x, y in zip(rng.permutation(5000), rng.integers(0, 2, 5000))]
    df = _scored(spark, rows)
    curve = {r.threshold: (r.tp, r.fp) for r in fraud.pr_curve(df, "s", ranges=16).collect()}
    ordered = sorted(rows, reverse=True)
    tp = fp = 0
    for s, y in ordered:
        tp += y
        fp += 1 - y
        assert curve[s] == (tp, fp)


def test_pca_laws_on_training_rows(spark, tables):
    pcs = fj.fraud_pca_features(spark, tables)
    train = np.array(
        [list(r)[1:] for r in pcs.where(~fraud.held_out()).collect()], dtype=float
    )
    assert pcs.count() == spark.read.parquet(f"{tables}/card_transactions.parquet").count()
    assert np.allclose(train.mean(axis=0), 0, atol=1e-8)
    var = train.var(axis=0, ddof=1)
    assert np.all(np.diff(var) <= 1e-9)
    assert abs(var.sum() - 28) < 1e-6
    corr = np.corrcoef(train, rowvar=False)
    off = corr - np.diag(np.diag(corr))
    assert np.abs(off).max() < 1e-6


def _planted(spark, n=23160, seed=3):
    """Payments made up for the test: one in 579 is fraud, with a few inputs shifted."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 28))
    y = (np.arange(n) % 579 == 17).astype(int)
    base[y == 1, :4] += 3.0
    amount = np.where(y == 1, rng.gamma(2, 200, n), rng.gamma(2, 40, n))
    rows = [
        (i, i % 997, int(i) * 7, *map(float, base[i]), float(amount[i]), int(y[i]))
        for i in range(n)
    ]
    cols = ", ".join(f"v{i} double" for i in range(1, 29))
    df = spark.createDataFrame(rows, f"txn_id bigint, card_id bigint, secs bigint, {cols}, amount double, class int")
    return df.withColumn("txn_time", F.timestamp_seconds("secs").cast("timestamp_ntz")).drop("secs")


def test_score_beats_prevalence_on_planted_data(spark):
    cards = _planted(spark)
    scores = fraud.train_and_score(cards).scores
    held = scores.count()
    assert held == cards.where(fraud.held_out()).count()
    prevalence = scores.agg(F.avg("class")).first()[0]
    area = fraud.auprc(scores, "score").first()[0]
    assert prevalence > 0
    assert area > prevalence
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_held_out_labels_never_reach_the_model(spark):
    cards = _planted(spark, n=5790, seed=5)
    flipped = cards.withColumn("class", F.when(fraud.held_out(), 1 - F.col("class")).otherwise(F.col("class")))
    a = {r.txn_id: r.score for r in fraud.train_and_score(cards).scores.collect()}
    b = {r.txn_id: r.score for r in fraud.train_and_score(flipped).scores.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_fraud_score_runs_on_tables(spark, tables):
    df = fj.fraud_score(spark, tables)
    assert df.columns == ["txn_id", "class", "score"]
    assert df.where(F.col("txn_id") % 5 != 0).count() == 0


def test_cost_threshold_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    # Made-up scored payments for the test: ties on scores, a missing amount among frauds.
    rows = []
    for i in range(400):
        y = int(rng.random() < 0.1)
        s = float(round(rng.random() * (1.5 if y else 1.0), 2))
        amt = None if i == 7 else float(round(rng.gamma(2, 50), 2))
        rows.append((i, y, s, amt))
    rows.append((400, 1, 0.5, None))
    df = spark.createDataFrame(rows, "txn_id bigint, class int, score double, amount double")
    got = fraud.cost_threshold(df, review_cost=5.0).first()
    best = None
    for t in sorted({r[2] for r in rows}, reverse=True):
        cost = 0.0
        for _, y, s, a in rows:
            if s >= t and y == 0:
                cost += 5.0
            if s < t and y == 1:
                cost += 5.0 if a is None else a
        key = (round(cost, 2), -t)
        if best is None or key < best[0]:
            best = (key, t, cost)
    assert got.threshold == best[1]
    assert abs(got.expected_cost - best[2]) < 1e-6


def test_fraud_cost_threshold_runs_on_tables(spark, tables):
    row = fj.fraud_cost_threshold(spark, tables).first()
    assert row is None or row.expected_cost >= 0
