"""JSON bodies against Python's json module, approximate quantiles against
exact ranks, and value text against the shortest round-trip rendering."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from dayclock.operators.cells import STORE_SQL
from dayclock.plans import api, fleet, quality
from tests.conftest import data_root
from tests.oracle import run_sql


def _time(s: int) -> str:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")


def _dumps(obj) -> str:
    return json.dumps(obj, separators=(",", ":"), ensure_ascii=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _metric_points(data_dir):
    res = run_sql(data_dir, STORE_SQL + "SELECT sensor_id, metric, epoch_s, value_text FROM metric_cells")
    points = {}
    for sensor, metric, epoch, text in res.rows:
        points.setdefault((sensor, metric), []).append((epoch, text))
    return points


def _late_rows(data_dir):
    return run_sql(data_dir, STORE_SQL + "SELECT epoch_s, sensor_id, value FROM late_log").rows


def test_series_api(spark, data_dir):
    points = _metric_points(data_dir)
    tables = {r[0] for r in run_sql(data_dir, "SELECT DISTINCT table_name FROM series_cells").rows}
    late = sorted(_late_rows(data_dir))
    paths = run_sql(data_dir, "SELECT path, count(*) FROM series_requests GROUP BY path").rows
    got = {r.path: (r.n_requests, r.body) for r in api.series_api(spark, data_dir).collect()}
    assert set(got) == {p for p, _ in paths}
    for path, n in paths:
        parts = path.split("/")
        if path == "/lateEvents":
            if any(s is None or v is None for _, s, v in late):
                body = "[{}]"
            else:
                body = _dumps([{"sensor-id": s, "time": _time(e), "value": v} for e, s, v in late])
        elif len(parts) == 3 and parts[0] == "" and parts[1] and parts[2]:
            token, metric = parts[1], parts[2]
            number = token.replace("sensor", "")
            table = f"sensor_{number}_{metric}_values"
            if metric not in ("max", "min", "avg", "sum"):
                body = "[]"
            elif table not in tables:
                body = "[{}]"
            else:
                pts = sorted(points.get((f"sensor_{number}", metric), []))
                body = _dumps([{"sensor-id": f"sensor-{number}", "time": _time(e), "value": v} for e, v in pts])
        else:
            body = None
        assert got[path] == (n, body), path


def _within_rank(values, reported, p):
    """True when ``reported`` is a value whose rank is within 1% of n of the
    exact p-quantile's rank (NaN above every number)."""
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(ordered)
    exact_rank = max(1, math.ceil(p * n))
    slack = max(1, math.ceil(0.01 * n))
    for rank, v in enumerate(ordered, start=1):
        same = (math.isnan(v) and math.isnan(reported)) or v == reported
        if same and abs(rank - exact_rank) <= slack:
            return True
    return False


def test_approx_daily_quantiles(spark, data_dir):
    readings = run_sql(data_dir, fleet._R + """
        SELECT sensor_id, window_start, list(value) FROM readings WHERE NOT is_late AND closed
        GROUP BY ALL""").rows
    values = {(s, w.replace(tzinfo=None)): v for s, w, v in readings}
    rows = fleet.approx_daily_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = values[(r.sensor_id, r.window_start)]
        assert r.n == len(vals)
        assert _within_rank(vals, r.median_value, 0.5)
        assert _within_rank(vals, r.p95_value, 0.95)


def test_approx_lag_percentiles(spark, data_dir):
    lags = run_sql(data_dir, quality._LAGGED + """
        SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE), list(lag_s) FROM lagged GROUP BY ALL""").rows
    by_day = dict(lags)
    rows = quality.approx_lag_percentiles(spark, data_dir).collect()
    assert len(rows) == len(by_day)
    for r in rows:
        vals = [float(v) for v in by_day[r.day]]
        assert r.n == len(vals)
        for p, got in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            assert _within_rank(vals, float(got), p)


def _java_text(x: float) -> str:
    """Shortest round-trip text in the feed's format, built from repr()."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    digits, exp = repr(abs(x)).split("e") if "e" in repr(abs(x)) else (repr(abs(x)), "0")
    whole, _, frac = digits.partition(".")
    sig = (whole + frac).lstrip("0")
    point = int(exp) + len(whole) - (len(whole + frac) - len((whole + frac).lstrip("0")))
    sig = sig.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if point > 0:
            ip, fp = sig[:point].ljust(point, "0"), sig[point:] or "0"
        else:
            ip, fp = "0", "0" * -point + sig
        return f"{sign}{ip}.{fp}"
    return f"{sign}{sig[0]}.{sig[1:] or '0'}E{point - 1}"
