"""Small text rules against plain Python on random inputs (made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from dayclock.functions.timeparts import utc_day, utc_text
from dayclock.operators.cells import row_seconds
from dayclock.plans.api import resolve_path

PIECES = ["sensor7", "7", "sensor_7", "sensor", "", "max", "min", "avg", "sum", "MAX", "mean", "lateEvents",
          "sensor７", "a b", "\n", "x\n"]


def _path(rng):
    parts = [rng.choice(PIECES) for _ in range(rng.randint(0, 3))]
    path = "/" + "/".join(parts)
    if rng.random() < 0.1:
        path += "/"
    if rng.random() < 0.05:
        path = path.lstrip("/")
    return path


def _resolve(path):
    if path == "/lateEvents":
        return ("late", None, "late", "late_events")
    m = re.fullmatch(r"/([^/]+)/([^/]+)", path, re.S)
    if not m:
        return (None, None, None, None)
    sensor = "sensor_" + m.group(1).replace("sensor", "")
    metric = m.group(2) if m.group(2) in ("max", "min", "avg", "sum") else None
    return ("series", sensor, metric, None if metric is None else f"{sensor}_{metric}_values")


def test_request_paths_resolve_by_the_rules(spark):
    rng = random.Random(3)
    paths = sorted({_path(rng) for _ in range(3000)} | {"/lateEvents", "/lateEvents/", "//max", "/7/avg"})
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.route, r.sensor_id, r.metric, r.table_name)
           for r in df.select("path", *resolve_path(F.col("path"))).collect()}
    for p in paths:
        assert got[p] == _resolve(p), repr(p)


def test_row_keys_and_utc_text(spark):
    rng = random.Random(4)
    keys = ["cf:" + str(rng.randint(-10**12, 10**12)) for _ in range(500)]
    keys += ["cf:", "cf:12\n", "cf: 12", "cf:+5", "cf:1.5", "xf:12", "cf:99999999999999999999", "12"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.s for r in df.select("k", row_seconds(F.col("k")).alias("s")).collect()}
    for k in keys:
        body = k[3:] if k.startswith("cf:") else None
        want = int(body) if body is not None and re.fullmatch(r"[+-]?[0-9]+", body) and abs(int(body)) < 2**63 else None
        assert got[k] == want, repr(k)
    seconds = [rng.randint(-5 * 10**9, 5 * 10**10) for _ in range(1000)] + [0, -1, 86399, 86400, -86400, -86401]
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    rows = df.select("s", utc_text(F.col("s")).alias("t"), utc_day(F.col("s")).alias("d")).collect()
    for r in rows:
        when = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.s)
        assert r.t == when.strftime("%Y-%m-%d %H:%M:%S"), r.s
        assert r.d == when.date(), r.s
