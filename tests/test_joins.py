"""The inner-plus-anti form of outer joins gives exactly the SQL join rows."""

from collections import Counter

import pytest

from ordersmith.operators.joins import outer_join, unmatched

# Made-up rows for the test: repeated keys on both sides, null keys, unmatched keys.
LEFT = [(1, "a"), (1, "a"), (2, "b"), (None, "n"), (5, "e")]
RIGHT = [(1, 10), (1, 11), (3, 30), (None, 99), (2, 20)]


def brute(how):
    out = []
    matched_r = set()
    for lk, lv in LEFT:
        hits = [(j, r) for j, r in enumerate(RIGHT) if lk is not None and r[0] == lk]
        for j, r in hits:
            matched_r.add(j)
            out.append((lk, lv, *r))
        if not hits and how in ("left", "full"):
            out.append((lk, lv, None, None))
    if how in ("right", "full"):
        for j, r in enumerate(RIGHT):
            if not any(lk is not None and lk == r[0] for lk, _ in LEFT):
                out.append((None, None, *r))
    return Counter(out)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_outer_join_matches_brute_force(spark, how):
    left = spark.createDataFrame(LEFT, "k bigint, lv string")
    right = spark.createDataFrame(RIGHT, "rk bigint, rv bigint")
    got = Counter(tuple(r) for r in outer_join(left, "k", right, "rk", how).collect())
    assert got == brute(how)
    native = Counter(tuple(r) for r in left.join(right, left.k == right.rk, how).collect())
    assert got == native


def test_unmatched_keeps_null_keys_and_repeats(spark):
    left = spark.createDataFrame(LEFT, "k bigint, lv string")
    right = spark.createDataFrame(RIGHT, "rk bigint, rv bigint")
    got = Counter(tuple(r) for r in unmatched(left, "k", right, "rk").collect())
    assert got == Counter([(None, "n"), (5, "e")])
