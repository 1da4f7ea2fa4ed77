"""Fleet health queries against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dayclock.plans import health
from dayclock.sources.tables import REQUESTS, SERIES_CELLS
from tests.conftest import data_root
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (health.delay_tradeoff, health.DELAY_TRADEOFF_SQL, ["delay_s"]),
    (health.sensor_daily_profile, health.SENSOR_DAILY_PROFILE_SQL, ["sensor_id", "day"]),
    (health.interval_coverage_daily, health.INTERVAL_COVERAGE_DAILY_SQL, ["sensor_id", "day"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, query, sql, key, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql), key)


def test_requests_see_what_was_written_before_them(spark, tmp_path):
    """Cells and requests are made up for the test."""
    t = lambda day, hour: dt.datetime(2022, 3, day, hour)
    s = lambda day, hour: int(t(day, hour).replace(tzinfo=dt.timezone.utc).timestamp())
    cells = [("sensor_1_max_values", f"cf:{s(1, 5)}", "cf:max_val", "1", t(1, 6)),
             ("sensor_1_max_values", f"cf:{s(1, 5)}", "cf:max_val", "2", t(3, 7)),
             ("sensor_1_max_values", f"cf:{s(1, 3)}", "cf:max_val", "9", t(3, 8)),
             ("late_events", f"cf:{s(2, 1)}", "cf:value", "x", t(2, 2)), ("late_events", f"cf:{s(2, 1)}", "cf:sensor", "a", t(2, 2))]
    spark.createDataFrame(cells, SERIES_CELLS).write.parquet(str(tmp_path / "series_cells.parquet"))
    requests = [(1, t(1, 5), "/1/max", None, None), (2, t(1, 6), "/sensor1/max", None, None), (3, t(3, 6), "/1/max", t(1, 5), None),
                (4, t(3, 9), "/1/max", t(1, 0), t(1, 4)), (5, t(2, 2), "/lateEvents", None, None), (6, t(2, 2), "/1/median", None, None),
                (7, t(2, 2), "/7/sum", None, None)]
    spark.createDataFrame([(*r, None) for r in requests], REQUESTS).write.parquet(str(tmp_path / "series_requests.parquet"))
    got = {r.request_id: tuple(r)[1:] for r in health.request_freshness(spark, str(tmp_path), "Europe/Berlin").collect()}
    first = "2022-03-01 06:00:00"
    assert got == {
        1: ("sensor_1", "max", None, None, None, None, False),
        2: ("sensor_1", "max", s(1, 5), first, 1.0, 3600, True),
        3: ("sensor_1", "max", s(1, 5), first, 1.0, 49 * 3600, True),
        4: ("sensor_1", "max", s(1, 5), first, 2.0, 52 * 3600, False),
        5: (None, "late", s(2, 1), "2022-03-02 02:00:00", None, 3600, True),
        7: ("sensor_7", "sum", None, None, None, None, False)}


def test_every_request_for_a_series_gets_a_row(spark, sf001):
    rows = health.request_freshness(spark, sf001)
    assert rows.count() == rows.select("request_id").distinct().count() > 0
    assert rows.where("newest_epoch_s is not null and newest_value is not null").count() > 0
