"""Compare a Spark result with reference SQL run by DuckDB over the same files.

Rows are compared as plain Python values so that null and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from dayclock.sources.tables import SCHEMAS, table_path


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def run_sql(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: Result, key: list[str], rel: float = 1e-9) -> int:
    """Assert equal row sets keyed by ``key`` (doubles within ``rel``); returns the count."""
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    pick = [expected.columns.index(c) for c in columns]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(r[i]) for i in pick) for r in expected.rows]
    kidx = [columns.index(k) for k in key]

    def key_of(r):
        return tuple("NaN" if isinstance(r[i], float) and math.isnan(r[i]) else r[i] for i in kidx)

    got_rows = {key_of(r): r for r in got}
    exp_rows = {key_of(r): r for r in exp}
    assert len(got_rows) == len(got), "duplicate keys in result"
    assert len(exp_rows) == len(exp), "duplicate keys in reference"
    assert set(got_rows) == set(exp_rows), (
        f"key mismatch: extra={sorted(set(got_rows) - set(exp_rows), key=str)[:5]} "
        f"missing={sorted(set(exp_rows) - set(got_rows), key=str)[:5]}")
    for k, row in got_rows.items():
        ref = exp_rows[k]
        for name, a, b in zip(columns, row, ref):
            assert _same(a, b, rel), f"{k} column {name}: got {a!r}, expected {b!r}"
    return len(got_rows)
