"""Warehouse tables: loads, bucketing laws, versioned changes and a brute-force merge check."""

import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from ordersmith.plans import warehouse_jobs as wj
from ordersmith.sinks.files import write_csv
from ordersmith.sources.catalog import read_table
from ordersmith.workspace import unique_name
from tests.oracle import assert_same_rows


def _bucket_of_file(path: str) -> int:
    return int(re.search(r"_(\d{5})\.c000", path).group(1))


def test_residents_bucketed_table(spark, tables):
    df = wj.residents_bucketed_table(spark, tables)
    assert_same_rows(df, tables, wj.RESIDENTS_SQL)
    files = df.select("city", F.input_file_name().alias("f")).collect()
    buckets = defaultdict(set)
    for r in files:
        buckets[r.city].add(_bucket_of_file(r.f))
    assert all(len(b) == 1 for b in buckets.values())
    assert {b for s in buckets.values() for b in s} <= {0, 1, 2}


def test_residents_insert(spark, tables):
    assert_same_rows(wj.residents_insert(spark, tables), tables, wj.RESIDENTS_INSERT_SQL)


def test_residents_update(spark, tables):
    assert_same_rows(wj.residents_update(spark, tables), tables, wj.RESIDENTS_UPDATE_SQL)


def test_residents_delete(spark, tables):
    assert_same_rows(wj.residents_delete(spark, tables), tables, wj.RESIDENTS_DELETE_SQL)


def test_residents_apply_changes(spark, tables):
    assert_same_rows(wj.residents_apply_changes(spark, tables), tables, wj.RESIDENTS_APPLY_CHANGES_SQL)


def test_apply_changes_matches_sequential_replay(spark, tables):
    base = {r.sno: (r.name, r.city) for r in read_table(spark, tables, "residents").collect()}
    changes = sorted(
        {tuple(r) for r in read_table(spark, tables, "resident_changes").collect()},
        key=lambda c: (c[5], c[0]),
    )
    state = dict(base)
    for change_id, op, sno, name, city, _ in changes:
        op = op.strip().upper()
        if op == "INSERT":
            state[sno] = (name, city)
        elif op == "UPDATE" and sno in state:
            old = state[sno]
            state[sno] = (name if name is not None else old[0], city if city is not None else old[1])
        elif op == "DELETE":
            state.pop(sno, None)
    got = wj.residents_apply_changes(spark, tables).collect()
    assert {r.sno: (r.name, r.city) for r in got} == state
    assert len(got) == len(state)


@pytest.mark.parametrize("files_per_bucket", [1, 4])
def test_residents_compact(spark, tables, files_per_bucket):
    df = wj.residents_compact(spark, tables, files_per_bucket)
    assert_same_rows(df, tables, wj.RESIDENTS_SQL)
    files = {r.f for r in df.select(F.input_file_name().alias("f")).collect()}
    per_bucket = Counter(_bucket_of_file(f) for f in files)
    assert set(per_bucket.values()) == {files_per_bucket}
    cities = defaultdict(set)
    for r in df.select("city", F.input_file_name().alias("f")).collect():
        cities[r.city].add(_bucket_of_file(r.f))
    assert all(len(b) == 1 for b in cities.values())


def test_orders_table_load_appends(spark, tables):
    files = tempfile.mkdtemp(prefix="orders-files-") + "/f"
    write_csv(read_table(spark, tables, "retail_orders"), files)
    table = unique_name("orders")
    df = wj.load_delimited_table(spark, files, "retail_db_test", table)
    assert_same_rows(df, tables, wj.ORDERS_TABLE_LOAD_SQL)
    n = df.count()
    twice = wj.load_delimited_table(spark, files, "retail_db_test", table)
    assert twice.count() == 2 * n


def test_shoppers_table_load(spark, tables):
    df = wj.shoppers_table_load(spark, tables)
    assert_same_rows(df, tables, wj.SHOPPERS_TABLE_LOAD_SQL)
