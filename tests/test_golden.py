"""Daily statistics, lateness and feeds on the hand-made stream."""

from __future__ import annotations

import datetime as dt

import pytest

from dayclock.plans import daily
from tests import golden


def _ts(s: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


@pytest.fixture(scope="module")
def stream_dir(tmp_path_factory):
    return golden.write_messages(str(tmp_path_factory.mktemp("golden")))


def _summary_rows(df):
    return sorted(
        (r.sensor_id, int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()), r.n, r.min_value,
         r.min_epoch_s, r.max_value, r.max_epoch_s, r.sum_value, r.avg_value)
        for r in df.collect())


def test_window_summary_closed_days(spark, stream_dir):
    assert _summary_rows(daily.window_summary(spark, stream_dir)) == sorted(golden.CLOSED)


def test_window_end_is_start_plus_a_day(spark, stream_dir):
    for r in daily.window_summary(spark, stream_dir).collect():
        assert r.window_end - r.window_start == dt.timedelta(days=1)


def test_closing_seq(spark, stream_dir):
    rows = {(r.sensor_id, r.window_start): r for r in daily.closed_windows(spark, stream_dir).collect()}
    assert rows[("sensor_1", _ts(golden.DAY1))].closing_seq == 7
    assert rows[("sensor_2", _ts(golden.DAY2))].closing_seq == 12
    assert rows[("sensor_1", _ts(golden.DAY3))].closed is False


def test_hourly_windows_judge_lateness_per_hour(spark, stream_dir):
    rows = daily.hourly_window_summary(spark, stream_dir).collect()
    # Row 3 (01:30) arrives after row 2 (02:00) closed the 01:00 hour.
    assert all(r.max_epoch_s != 1647390600 for r in rows)
