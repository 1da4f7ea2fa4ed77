"""Options of the daily statistics, feeds and parsing, and the added queries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dayclock.plans import daily, store
from tests import golden
from tests.conftest import data_root
from tests.oracle import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def stream_dir(tmp_path_factory):
    return golden.write_messages(str(tmp_path_factory.mktemp("golden-options")))


def test_include_open_adds_the_newest_day(spark, stream_dir):
    rows = daily.window_summary(spark, stream_dir, include_open=True).collect()
    assert len(rows) == len(golden.CLOSED) + 1
    newest = max(rows, key=lambda r: r.window_start)
    assert (newest.sensor_id, newest.n, newest.max_value) == ("sensor_1", 1, 12.0)


def test_delay_lets_stragglers_count(spark, stream_dir):
    # With a day's delay only day one closes (row 12 reaches its end plus a
    # day), and rows 8 and 9 are on time and count.
    rows = {(r.sensor_id, r.window_start): r
            for r in daily.window_summary(spark, stream_dir, delay_s=86400).collect()}
    day1 = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=golden.DAY1)
    assert set(rows) == {("sensor_1", day1), ("sensor_2", day1), ("sensor_3", day1)}
    assert (rows[("sensor_2", day1)].n, rows[("sensor_2", day1)].max_value) == (3, 99.0)
    assert rows[("sensor_3", day1)].min_value == 0.25


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_added_queries_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(daily.window_summary_with_delay(spark, data_dir),
                     run_sql(data_dir, daily.WINDOW_SUMMARY_WITH_DELAY_SQL), ["sensor_id", "window_start"])
    assert_same_rows(store.late_log_by_sensor(spark, data_dir),
                     run_sql(data_dir, store.LATE_LOG_BY_SENSOR_SQL), ["sensor_id", "epoch_s"])
