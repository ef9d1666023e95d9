"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame holds the SQL's rows (as a multiset unless ``ordered``)."""
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, (df.columns, cols)
    got_n, exp_n = normalise(got), normalise(expected)
    if not ordered:
        got_n = sorted(got_n, key=sort_key)
        exp_n = sorted(exp_n, key=sort_key)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for i, (a, b) in enumerate(zip(got_n, exp_n)):
        assert _close(a, b), (i, a, b)
    return len(got_n)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
