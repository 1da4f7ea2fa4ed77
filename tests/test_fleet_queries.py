"""Fleet analytics and quality checks against reference SQL."""

from __future__ import annotations

import os

import pytest

from dayclock.plans import fleet, quality
from tests.conftest import data_root
from tests.oracle import assert_same_rows, run_sql

CASES = [
    (fleet.fleet_daily_summary, fleet.FLEET_DAILY_SUMMARY_SQL, ["day"]),
    (fleet.fleet_daily_extremes, fleet.FLEET_DAILY_EXTREMES_SQL, ["day"]),
    (fleet.top_sensors_daily_max, fleet.TOP_SENSORS_DAILY_MAX_SQL, ["day", "rank"]),
    (fleet.rolling_7day_avg, fleet.ROLLING_7DAY_AVG_SQL, ["sensor_id", "day"]),
    (fleet.day_over_day_change, fleet.DAY_OVER_DAY_CHANGE_SQL, ["sensor_id", "day"]),
    (fleet.value_histogram_daily, fleet.VALUE_HISTOGRAM_DAILY_SQL, ["day", "bin_low"]),
    (fleet.reading_zscore_outliers, fleet.READING_ZSCORE_OUTLIERS_SQL, ["seq"]),
    (fleet.site_daily_summary, fleet.SITE_DAILY_SUMMARY_SQL, ["site", "day"]),
    (fleet.late_rate_daily, fleet.LATE_RATE_DAILY_SQL, ["sensor_id", "day"]),
    (fleet.silent_sensors_daily, fleet.SILENT_SENSORS_DAILY_SQL, ["sensor_id", "day"]),
    (fleet.sensor_coverage, fleet.SENSOR_COVERAGE_SQL, ["sensor_id"]),
    (fleet.latest_reading_per_sensor, fleet.LATEST_READING_PER_SENSOR_SQL, ["sensor_id"]),
    (fleet.retired_sensor_readings, fleet.RETIRED_SENSOR_READINGS_SQL, ["seq"]),
    (fleet.approx_distinct_sensors_daily, fleet.APPROX_DISTINCT_SENSORS_DAILY_SQL, ["day"]),
    (quality.reject_reasons_daily, quality.REJECT_REASONS_DAILY_SQL, ["day", "error"]),
    (quality.ingest_lag_stats, quality.INGEST_LAG_STATS_SQL, ["sensor_id", "day"]),
    (quality.duplicate_readings, quality.DUPLICATE_READINGS_SQL, ["sensor_id", "epoch_s", "value"]),
    (quality.sensor_gaps, quality.SENSOR_GAPS_SQL, ["sensor_id", "gap_start_s"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, query, sql, key, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql), key, rel=1e-7)
