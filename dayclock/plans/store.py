"""Loading the result feeds into the stored series and previewing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.operators.cells import STORE_SQL, current_cells, number_sql
from dayclock.operators.upsert import (
    METRIC_KEY, feed_rows, last_write_wins, metric_writes, store_late_rows, store_metric_rows,
)
from dayclock.plans.feeds import FEED_CTES_SQL
from dayclock.sources import tables
from dayclock.storage import run_folder
from dayclock.streaming.loaders import load_late_feed, load_metric_feeds


def upsert_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the metric feeds into the stored series (seeded from the store
    export) and return the resulting metrics table."""
    out_dir = out_dir or run_folder(spark, "upsert_metrics")
    store = store_metric_rows(current_cells(tables.series_cells(spark, data_dir)))
    table = load_metric_feeds(spark, tables.table_path(data_dir, "result_lines"),
                              tables.roster(spark, data_dir), out_dir, store, max_files_per_trigger)
    return table.read().select("sensor_id", "metric", "epoch_s", "value", "day")


def upsert_late_events(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the late feed into the stored late log keyed by second alone."""
    out_dir = out_dir or run_folder(spark, "upsert_late_events")
    store = store_late_rows(current_cells(tables.series_cells(spark, data_dir)))
    table = load_late_feed(spark, tables.table_path(data_dir, "result_lines"), out_dir, store,
                           max_files_per_trigger=max_files_per_trigger)
    return table.read().select("epoch_s", "sensor_id", "value", "day")


def late_log_by_sensor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the late feed into a late log keyed by sensor and second, so late
    readings of different sensors in the same second are all kept."""
    out_dir = out_dir or run_folder(spark, "late_log_by_sensor")
    store = store_late_rows(current_cells(tables.series_cells(spark, data_dir)))
    table = load_late_feed(spark, tables.table_path(data_dir, "result_lines"), out_dir, store,
                           key=("sensor_id", "epoch_s"))
    return table.read().select("sensor_id", "epoch_s", "value", "day")


def metric_upsert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What loading the metric feeds would change: new keys and changed values.

    Values compare as doubles with NaN equal to NaN (Spark's equality); a
    stored text that is not a number reads as null.
    """
    stored = store_metric_rows(current_cells(tables.series_cells(spark, data_dir)))
    before = last_write_wins(stored, METRIC_KEY, ["value", "day_no"])
    writes, _ = metric_writes(feed_rows(tables.result_lines(spark, data_dir)), tables.roster(spark, data_dir))
    after = last_write_wins(before.unionByName(writes), METRIC_KEY, ["value", "day_no"])
    old = before.select(*METRIC_KEY, F.col("value").alias("old_value"), F.lit(True).alias("stored"))
    joined = after.join(old, METRIC_KEY, "left")
    changed = joined.where(F.col("stored").isNull() | ~F.col("old_value").eqNullSafe(F.col("value")))
    return changed.select(
        *METRIC_KEY, "old_value", F.col("value").alias("new_value"),
        F.when(F.col("stored").isNull(), F.lit("new")).otherwise(F.lit("update")).alias("change"))


# Reference SQL (DuckDB): stored values, then feed writes applied in
# feed_offset order, the last write per key winning.
_LOADED_SQL = STORE_SQL + ", " + FEED_CTES_SQL + """
, feed_writes AS (
  SELECT sensor_id, metric, epoch_s, value, 1 AS src, feed_offset FROM feed
  WHERE error IS NULL AND topic IN ('max', 'min', 'sum', 'avg')
    AND sensor_id IN (SELECT sensor_id FROM sensor_roster WHERE sensor_id IS NOT NULL)
), stored AS (
  SELECT sensor_id, metric, epoch_s, arg_max(value, value) AS value FROM metric_cells GROUP BY ALL
), writes AS (
  SELECT sensor_id, metric, epoch_s, value, 0 AS src, NULL::BIGINT AS feed_offset FROM stored
  UNION ALL SELECT * FROM feed_writes
), after_load AS (
  SELECT sensor_id, metric, epoch_s,
         arg_max(value, (src, coalesce(feed_offset, -9223372036854775808))) AS value
  FROM writes GROUP BY ALL
), late_writes AS (
  SELECT epoch_s, sensor_id, {late_number} AS value, 0 AS src, NULL::BIGINT AS feed_offset FROM late_log
  UNION ALL
  SELECT epoch_s, sensor_id, value, 1, feed_offset FROM feed WHERE topic = 'late' AND error IS NULL
), late_after_load AS (
  SELECT epoch_s,
         arg_max({'s': sensor_id, 'v': value}, (src, coalesce(feed_offset, -9223372036854775808))) AS w
  FROM late_writes GROUP BY epoch_s
)
""".replace("{late_number}", number_sql("value"))
UPSERT_METRICS_SQL = _LOADED_SQL + """
SELECT sensor_id, metric, epoch_s, value,
       DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day
FROM after_load
"""
UPSERT_LATE_EVENTS_SQL = _LOADED_SQL + """
SELECT epoch_s, w.s AS sensor_id, w.v AS value,
       DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day
FROM late_after_load
"""
METRIC_UPSERT_DIFF_SQL = _LOADED_SQL + """
SELECT a.sensor_id, a.metric, a.epoch_s, s.value AS old_value, a.value AS new_value,
       CASE WHEN s.epoch_s IS NULL THEN 'new' ELSE 'update' END AS change
FROM after_load a LEFT JOIN stored s USING (sensor_id, metric, epoch_s)
WHERE s.epoch_s IS NULL OR a.value IS DISTINCT FROM s.value
"""
LATE_LOG_BY_SENSOR_SQL = _LOADED_SQL + """
SELECT sensor_id, epoch_s,
       arg_max(value, (src, coalesce(feed_offset, -9223372036854775808))) AS value,
       DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day
FROM late_writes GROUP BY sensor_id, epoch_s
"""
