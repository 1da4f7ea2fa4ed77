"""Causes of lateness, drifting sensors and lagging consumers."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from dayclock.plans import diagnosis
from dayclock.sources.tables import COMMITS, MESSAGES, RESULT_LINES, ROSTER
from tests.conftest import data_root
from tests.oracle import assert_same_rows, run_sql

CASES = [(diagnosis.late_causes, diagnosis.LATE_CAUSES_SQL, ["seq"]),
         (diagnosis.sensor_drift, diagnosis.SENSOR_DRIFT_SQL, ["sensor_id"]),
         (diagnosis.feed_lag_daily, diagnosis.FEED_LAG_DAILY_SQL, ["group_id", "topic", "day"])]
DAY = 1647388800  # 2022-03-16 00:00 UTC


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, key, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-6) > 0


def test_lag_with_clocks_that_disagree(spark, tmp_path):
    """Made-up positions and messages in any order: some are read before they were published."""
    rng, t = random.Random(9), lambda: dt.datetime(2022, 3, 16) + dt.timedelta(seconds=rng.randrange(200_000), microseconds=rng.randrange(10**6))
    lines = [(o * rng.choice([1, 1, 9000]), topic, t(), None) for o in range(150) for topic in ("max", "late")]
    lines = [*{(r[0], r[1]): r for r in lines}.values()]
    commits = [(i, f"g{i % 3}", rng.choice(["max", "late", "sum"]), rng.choice([None, rng.randrange(160), rng.randrange(10**6)]), t())
               for i in range(200)]
    spark.createDataFrame(lines + lines[:40], RESULT_LINES).coalesce(1).write.parquet(str(tmp_path / "in"))
    spark.createDataFrame(commits, COMMITS).coalesce(1).write.parquet(str(tmp_path / "com"))
    for folder, name in (("in", "result_lines"), ("com", "consumer_commits")):
        part = next(p for p in os.listdir(tmp_path / folder) if p.endswith(".parquet"))
        os.link(tmp_path / folder / part, tmp_path / f"{name}.parquet")
    assert_same_rows(diagnosis.feed_lag_daily(spark, str(tmp_path)), run_sql(str(tmp_path), diagnosis.FEED_LAG_DAILY_SQL),
                     ["group_id", "topic", "day"])


def test_positions_are_not_paired_with_messages(spark, sf001, capsys):
    """No join compares rows of a topic that share nothing else, so work does not grow with their pairs."""
    diagnosis.feed_lag_daily(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "Join [topic#" in plan and not re.search(r"Join \[topic#\d+\], .* [<>]=? ", plan)


def test_constant_differences_are_no_drift(spark, tmp_path):
    """Three made-up sensors: one is off by 5, one drifts by half a degree a day, and the
    site as a whole changes from day to day."""
    lines = [f"sensor_{s}|{DAY + d * 86400}|{20 + d * d % 7 + off}" for d in range(9) if d != 4
             for s, off in ((1, 0), (2, 5), (3, -3 - d / 2), (4, 0))]
    spark.createDataFrame([(i, dt.datetime(2022, 3, 16), x) for i, x in enumerate(lines)], MESSAGES).write.parquet(
        str(tmp_path / "sensor_messages.parquet"))
    spark.createDataFrame([(f"sensor_{i}", "a", "m", 900, None, None) for i in (1, 2, 3, 4)], ROSTER).write.parquet(
        str(tmp_path / "sensor_roster.parquet"))
    found = {r.sensor_id: r for r in diagnosis.sensor_drift(spark, str(tmp_path)).collect()}
    assert found["sensor_2"].mean_offset == pytest.approx(5) and found["sensor_2"].drift_per_day == pytest.approx(0, abs=1e-9)
    assert found["sensor_3"].drift_per_day == pytest.approx(-0.5) and found["sensor_3"].n_days == 7
