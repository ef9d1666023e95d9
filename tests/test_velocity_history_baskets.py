"""Trailing totals, state history and pairs bought together, each against SQL or a plain replay.

The rows made up here put a third or more of all rows under one key.
"""

import datetime as dt
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ordersmith.operators import baskets
from ordersmith.operators.history import state_history
from ordersmith.operators.velocity import trailing_totals
from ordersmith.plans import fraud_jobs, join_reports, warehouse_jobs
from tests.oracle import assert_same_rows, normalise, sort_key

START = dt.datetime(2013, 9, 1)


def test_velocity_matches_sql(spark, tables):
    assert_same_rows(
        fraud_jobs.card_velocity_features(spark, tables), tables, fraud_jobs.CARD_VELOCITY_FEATURES_SQL
    )


def test_velocity_of_a_very_busy_card(spark):
    draw = np.random.default_rng(1)
    payments = []
    for i in range(1500):
        card = 0 if i % 3 == 0 else int(draw.integers(1, 40))
        seconds = int(draw.integers(0, 200)) * 900
        amount = [None, float("nan"), 0.005, 19.99][i % 4] if i % 5 == 0 else float(round(draw.gamma(2, 50), 2))
        payments.append((i, card, START + dt.timedelta(seconds=seconds, microseconds=i % 2), amount))
    frame = spark.createDataFrame(payments, "id long, card long, at timestamp_ntz, amount double")
    found = trailing_totals(frame, "id", "card", "at", "amount", {"1h": 3600, "day": 86400}).collect()
    assert len(found) == len(payments)
    rows = {x["id"]: x for x in found}
    for i, card, at, _ in payments:
        for name, seconds in (("1h", 3600), ("day", 86400)):
            before = [
                x for x in payments if x[1] == card and at - dt.timedelta(seconds=seconds) <= x[2] < at
            ]
            cents = sum(int(x[3] * 100 + 0.5 + 1e-9) for x in before if x[3] is not None and x[3] == x[3])
            assert rows[i][f"count_{name}"] == len(before)
            assert rows[i][f"amount_{name}"] == cents / 100


def replay(base, changes):
    """Apply changes one by one and note each state's span."""
    log = {}
    for change in set(changes):
        log.setdefault(change[2], []).append(change)
    spans = []
    for sno in set(log) | {x[0] for x in base}:
        state = next((x[1:] for x in base if x[0] == sno), None)
        held = [(None, state)]
        for _, op, _, name, city, at in sorted(log.get(sno, []), key=lambda x: (x[5], x[0])):
            op = op.strip().upper()
            if op == "INSERT":
                state = (name, city)
            elif op == "DELETE":
                state = None
            elif op == "UPDATE" and state:
                state = (name if name is not None else state[0], city if city is not None else state[1])
            if held[-1][0] == at:
                held.pop()
            held.append((at, state))
        changed = [x for i, x in enumerate(held) if i == 0 or x[1] != held[i - 1][1]]
        for (since, state), (until, _) in zip(changed, [*changed[1:], (None, None)]):
            if state:
                spans.append((sno, since, until, *state))
    return spans


def test_history_matches_a_replay_with_a_much_changed_person(spark):
    draw = np.random.default_rng(2)
    names = ["a", "b", " b", "", None]
    # Made-up people and change requests for the test.
    base = [(i, names[i % 5] or "x", names[(i + 1) % 5]) for i in range(30)]
    changes = []
    for i in range(900):
        op = ["INSERT", "UPDATE", "UPDATE", "DELETE", " update ", "OTHER"][draw.integers(0, 6)]
        sno = 3 if i % 3 == 0 else int(draw.integers(0, 60))
        at = START + dt.timedelta(hours=int(draw.integers(0, 300)))
        values = (None, None) if op == "DELETE" else (names[draw.integers(0, 5)], names[draw.integers(0, 5)])
        changes.append((i, op, sno, *values, at))
    changes += changes[:20]
    found = state_history(
        spark.createDataFrame(base, "sno long, name string, city string"),
        spark.createDataFrame(
            changes, "change_id long, op string, sno long, name string, city string, changed_at timestamp_ntz"
        ),
    )
    assert found.columns == ["sno", "valid_from", "valid_to", "name", "city"]
    got = sorted(normalise(tuple(x) for x in found.collect()), key=sort_key)
    assert got == sorted(normalise(replay(base, changes)), key=sort_key)


def test_history_holds_first_and_last_state_of_the_table(spark, tables):
    history = warehouse_jobs.residents_history(spark, tables).cache()
    now = history.where("valid_to IS NULL").select("sno", "name", "city")
    assert_same_rows(now, tables, warehouse_jobs.RESIDENTS_APPLY_CHANGES_SQL)
    first = history.where("valid_from IS NULL").select("sno", "name", "city")
    assert_same_rows(first, tables, warehouse_jobs.RESIDENTS_SQL)


def test_bought_together_matches_sql(spark, tables):
    assert_same_rows(
        join_reports.products_bought_together(spark, tables), tables, join_reports.PRODUCTS_BOUGHT_TOGETHER_SQL
    )


@pytest.mark.parametrize("part_items", [500, 7])
def test_bought_together_with_a_very_large_order(spark, monkeypatch, part_items):
    monkeypatch.setattr(baskets, "PART_ITEMS", part_items)
    draw = np.random.default_rng(3)
    orders = {0: set(range(120))} | {i: set(draw.integers(0, 200, 5).tolist()) for i in range(1, 60)}
    lines = [(o, p) for o, products in orders.items() for p in products for _ in range(1 + p % 2)]
    counts = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    held = Counter(p for products in orders.values() for p in products)
    frame = spark.createDataFrame(lines, "o long, p long")
    found = {(x["item_a"], x["item_b"]): x for x in baskets.pairs_together(frame, "o", "p").collect()}
    assert {k: x["orders_together"] for k, x in found.items()} == {k: n for k, n in counts.items() if n > 1}
    for (a, b), x in found.items():
        assert x["share_of_a"] == counts[a, b] / held[a] and x["share_of_b"] == counts[a, b] / held[b]
        assert x["lift"] == pytest.approx(counts[a, b] * len(orders) / (held[a] * held[b]))


def test_bought_together_gathers_the_lines_once(spark, data_root):
    found = join_reports.products_bought_together(spark, f"{data_root}/sf0.001")
    assert "order_item_order_id" not in found._jdf.queryExecution().executedPlan().toString()
