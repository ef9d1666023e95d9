"""Cost-sensitive training and model selection on payments made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.operators import fraud_models
from ordersmith.operators.fraud import auprc, held_out
from ordersmith.operators.fraud_models import cost_sensitive_scores, decision_cost, logistic, select_model
from ordersmith.plans import fraud_jobs


@pytest.fixture(scope="module")
def cards(spark):
    """One payment in fifty is a fraud, with some inputs shifted; amounts may be missing or 0."""
    draw = np.random.default_rng(4)
    n = 6000
    fraud = draw.random(n) < 0.02
    inputs = draw.normal(size=(n, 28))
    inputs[fraud, :3] += 2
    amount = np.round(draw.gamma(2, 60, n), 2)
    rows = [
        (i, i % 99, i * 11, *map(float, inputs[i]), [None, 0.0][i % 2] if i % 40 < 2 else float(amount[i]), int(fraud[i]))
        for i in range(n)
    ]
    columns = ", ".join(f"v{i} double" for i in range(1, 29))
    frame = spark.createDataFrame(rows, f"txn_id long, card_id long, secs long, {columns}, amount double, class int")
    return frame.withColumn("txn_time", F.timestamp_seconds("secs").cast("timestamp_ntz")).drop("secs").cache()


def scores(frame):
    return {x["txn_id"]: x["score"] for x in frame.collect()}


def close(a, b):
    return a.keys() == b.keys() and max(abs(a[k] - b[k]) for k in a) < 1e-6


def test_flags_cost_less_than_checking_nothing_or_everything(cards):
    scored = cost_sensitive_scores(cards).cache()
    assert scored.count() == cards.where(held_out()).count()
    assert scored.where("flagged <> (score >= 0.5) OR score < 0 OR score > 1 OR score IS NULL").count() == 0
    cost = decision_cost(scored).first()
    assert cost["cost"] < min(cost["none_flagged"], cost["all_flagged"])
    assert auprc(scored, "score").first()[0] > scored.agg(F.avg("class")).first()[0]


def test_only_proportions_of_weights_count(cards, monkeypatch):
    plain = scores(cost_sensitive_scores(cards))
    weight = fraud_models.cost_weight
    monkeypatch.setattr(fraud_models, "cost_weight", lambda **x: 1000 * weight(**x))
    assert close(plain, scores(cost_sensitive_scores(cards)))


def test_payments_without_weight_might_as_well_be_absent(cards):
    no_weight = ~held_out() & (F.col("class") == 1) & (F.coalesce("amount", F.lit(1.0)) == 0)
    assert cards.where(no_weight).count() > 0
    assert close(scores(cost_sensitive_scores(cards)), scores(cost_sensitive_scores(cards.where(~no_weight))))


def test_selection_takes_the_better_model_and_ignores_held_out_rows(cards):
    candidates = {"useless": logistic(10.0, 1.0), "a_sound_one": logistic()}
    rows = {x[0]: x[1:] for x in select_model(cards, candidates)}
    assert rows["useless"][0] == rows["a_sound_one"][0] == 4
    assert rows["a_sound_one"][1] > rows["useless"][1]
    assert rows["a_sound_one"][2] and rows["a_sound_one"][3] > 0.1
    assert rows["useless"][2:] == (False, None)
    changed = cards.withColumns(
        {"class": F.when(held_out(), 1 - F.col("class")).otherwise(F.col("class")), "v1": F.when(held_out(), 9.0).otherwise(F.col("v1"))}
    )
    again = {x[0]: x[1:] for x in select_model(changed, candidates)}
    for name in candidates:
        assert again[name][0] == rows[name][0] and again[name][2] == rows[name][2]
        assert again[name][1] == pytest.approx(rows[name][1], abs=1e-9)


def test_selection_without_frauds(spark, cards):
    rows = select_model(cards.where("class = 0"))
    assert [x[1:3] for x in rows] == [(0, None)] * 2
    assert [x[3] for x in rows].count(True) == 1 and all(x[4] is None for x in rows)


def test_jobs_run_on_tables(spark, tables):
    scored = fraud_jobs.fraud_cost_sensitive_score(spark, tables)
    assert scored.columns == ["txn_id", "class", "score", "flagged"]
    assert scored.where(~held_out()).count() == 0
    assert fraud_jobs.fraud_model_selection(spark, tables).where("chosen").count() == 1
