"""Daily (and other tumbling-window) statistics per sensor.

All statistics count only on-time readings of closed windows: a window is
closed once some valid reading, of any sensor, has reached its end. Late
readings never change a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.functions.timeparts import DAY_S
from dayclock.operators.aggregates import SUMMARY_COLUMNS, summarise
from dayclock.plans.readings import classified_readings, classified_readings_sql

HOUR_S = 3600


def closed_on_time(spark: SparkSession, data_dir: str, size_s: int = DAY_S,
                   include_open: bool = False, delay_s: int = 0) -> DataFrame:
    """On-time readings of closed windows, the input of every daily statistic.

    ``include_open`` also keeps the windows still open at the end of the
    input (flushing a finished data set).
    """
    readings = classified_readings(spark, data_dir, size_s, delay_s)
    on_time = readings.where(~F.col("is_late"))
    return on_time if include_open else on_time.where(F.col("closed"))


def window_summary(spark: SparkSession, data_dir: str, size_s: int = DAY_S,
                   include_open: bool = False, delay_s: int = 0) -> DataFrame:
    """Per sensor and closed window: n, lowest and highest reading with their
    seconds (earliest arrival wins ties), sum and mean."""
    readings = closed_on_time(spark, data_dir, size_s, include_open, delay_s)
    return summarise(readings, size_s).select(*SUMMARY_COLUMNS)


def window_summary_with_delay(spark: SparkSession, data_dir: str, delay_s: int = 600) -> DataFrame:
    """Daily statistics with a watermark delay: a window closes, and readings
    of it turn late, only once the clock passes its end by ``delay_s``.

    A sensor whose clock runs ahead (here up to ten minutes) then cannot close
    the day for the whole fleet early.
    """
    return window_summary(spark, data_dir, DAY_S, delay_s=delay_s)


def hourly_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_summary`` over one-hour windows, lateness judged per hour."""
    return window_summary(spark, data_dir, HOUR_S)


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest on-time reading per sensor and closed day, with its second."""
    return window_summary(spark, data_dir).select("sensor_id", "window_start", "max_value", "max_epoch_s")


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest on-time reading per sensor and closed day, with its second."""
    return window_summary(spark, data_dir).select("sensor_id", "window_start", "min_value", "min_epoch_s")


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of on-time readings per sensor and closed day."""
    return window_summary(spark, data_dir).select("sensor_id", "window_start", "n", "sum_value")


def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and arithmetic mean of on-time readings per sensor and closed day."""
    return window_summary(spark, data_dir).select("sensor_id", "window_start", "n", "avg_value")


def window_summary_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics over all valid readings, late ones included, open
    windows too, with n_late: what lateness left out."""
    readings = classified_readings(spark, data_dir)
    n_late = F.sum(F.col("is_late").cast("bigint")).alias("n_late")
    return summarise(readings, DAY_S, [n_late]).select(*SUMMARY_COLUMNS, "n_late")


def closed_windows(spark: SparkSession, data_dir: str, size_s: int = DAY_S) -> DataFrame:
    """When each per-sensor window closes: the smallest seq of a valid reading
    of any sensor at or after its end (null while open)."""
    readings = classified_readings(spark, data_dir, size_s).where(~F.col("is_late"))
    return readings.select("sensor_id", "window_start", "window_end", "closing_seq", "closed").distinct()


# Reference SQL (DuckDB): per-window statistics of on-time readings in closed
# windows, earliest arrival winning ties.
SUMMARY_SELECT_SQL = """
SELECT sensor_id, window_start, window_end, count(*) AS n,
       min(value) AS min_value, first(epoch_s ORDER BY value ASC, seq ASC) AS min_epoch_s,
       max(value) AS max_value, first(epoch_s ORDER BY value DESC, seq ASC) AS max_epoch_s,
       sum(value) AS sum_value, sum(value) / count(*) AS avg_value
FROM readings WHERE NOT is_late AND closed
GROUP BY sensor_id, window_start, window_end
"""
WINDOW_SUMMARY_SQL = classified_readings_sql(DAY_S) + SUMMARY_SELECT_SQL
HOURLY_WINDOW_SUMMARY_SQL = classified_readings_sql(HOUR_S) + SUMMARY_SELECT_SQL
WINDOW_SUMMARY_ALL_READINGS_SQL = classified_readings_sql(DAY_S) + """
SELECT sensor_id, window_start, window_end, count(*) AS n,
       min(value) AS min_value, first(epoch_s ORDER BY value ASC, seq ASC) AS min_epoch_s,
       max(value) AS max_value, first(epoch_s ORDER BY value DESC, seq ASC) AS max_epoch_s,
       sum(value) AS sum_value, sum(value) / count(*) AS avg_value,
       count(*) FILTER (WHERE is_late) AS n_late
FROM readings GROUP BY sensor_id, window_start, window_end
"""
CLOSED_WINDOWS_SQL = classified_readings_sql(DAY_S) + """
SELECT *, closing_seq IS NOT NULL AS closed FROM (
  SELECT w.sensor_id, w.window_start, w.window_end,
         (SELECT min(seq) FROM readings r WHERE r.epoch_s >= w.window_end_s) AS closing_seq
  FROM (SELECT DISTINCT sensor_id, window_start, window_end, window_end_s
        FROM readings WHERE NOT is_late) w
)
"""
WINDOW_MAX_SQL = f"SELECT sensor_id, window_start, max_value, max_epoch_s FROM ({WINDOW_SUMMARY_SQL})"
WINDOW_MIN_SQL = f"SELECT sensor_id, window_start, min_value, min_epoch_s FROM ({WINDOW_SUMMARY_SQL})"
WINDOW_SUM_SQL = f"SELECT sensor_id, window_start, n, sum_value FROM ({WINDOW_SUMMARY_SQL})"
WINDOW_AVG_SQL = f"SELECT sensor_id, window_start, n, avg_value FROM ({WINDOW_SUMMARY_SQL})"
WINDOW_SUMMARY_WITH_DELAY_SQL = WINDOW_SUMMARY_SQL.replace(
    "coalesce(window_end_s <= clock_s, false) AS is_late",
    "coalesce(window_end_s + 600 <= clock_s, false) AS is_late").replace(
    "window_end_s <= final_clock_s AS closed", "window_end_s + 600 <= final_clock_s AS closed")
