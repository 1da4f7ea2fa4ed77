"""The series API and the dashboard, answered from the stored series.

Requests are ``/<token>/<metric>`` (a sensor's series) or ``/lateEvents``.
A token names sensor ``sensor_`` + token with every ``sensor`` removed, so
``sensor1`` and ``1`` both mean ``sensor_1`` while ``sensor_1`` means
``sensor__1``. Metric names are exact: ``max``, ``min``, ``avg``, ``sum``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.functions.numbers import number_text
from dayclock.functions.text import json_object
from dayclock.functions.timeparts import utc_day, utc_day_of, utc_text
from dayclock.operators.cells import (
    LATE_TABLE, METRICS, STORE_SQL, current_cells, late_log, number_sql, row_seconds, sensor_from_token,
    series_table, table_points,
)
from dayclock.plans.series import late_rows, stored_metrics, series_arrays
from dayclock.sources import store, tables

LATE_PATH = "/lateEvents"
SERIES_PATH = r"^/([^/]+)/([^/]+)\z"


def resolve_path(path: Column) -> list[Column]:
    """route ('late', 'series' or null), token, metric (exact name or null),
    sensor_id and the store table the path reads."""
    is_late = path == F.lit(LATE_PATH)
    is_series = ~is_late & path.rlike(SERIES_PATH)
    token = F.regexp_extract(path, SERIES_PATH, 1)
    raw_metric = F.regexp_extract(path, SERIES_PATH, 2)
    metric = F.when(is_series & raw_metric.isin(*METRICS), raw_metric)
    sensor = F.when(is_series, sensor_from_token(token))
    return [
        F.when(is_late, F.lit("late")).when(is_series, F.lit("series")).alias("route"),
        raw_metric.alias("raw_metric"),
        sensor.alias("sensor_id"),
        F.when(is_late, F.lit("late")).otherwise(metric).alias("metric"),
        F.when(is_late, F.lit(LATE_TABLE)).when(metric.isNotNull(), series_table(sensor, metric))
        .alias("table_name"),
    ]


def _stored_points(spark: SparkSession, store_dir: str) -> DataFrame:
    """Number of points per store table, from the typed store."""
    metrics = store.stored_metrics(spark, store_dir).groupBy("sensor_id", "metric").agg(F.count("*").alias("n_points"))
    return metrics.select(series_table(F.col("sensor_id"), F.col("metric")).alias("table_name"), "n_points").unionByName(
        store.stored_late_log(spark, store_dir).groupBy(F.lit(LATE_TABLE).alias("table_name")).agg(F.count("*").alias("n_points")))


def series_lookup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each request resolved to its sensor and metric, with the series' point count."""
    requests = tables.requests(spark, data_dir).select("request_id", *resolve_path(F.col("path")))
    points = _stored_points(spark, store_dir) if store_dir else table_points(tables.series_cells(spark, data_dir))
    joined = requests.join(points, "table_name", "left")
    return joined.select(
        "request_id", "sensor_id", "metric",
        F.when(F.col("metric").isNotNull(), F.coalesce("n_points", F.lit(0)).cast("bigint"))
        .alias("n_points"),
    )


def _series_bodies(current: DataFrame) -> DataFrame:
    """JSON body and number of values of every stored metric series, by table name."""
    return series_arrays(current).select(
        series_table(F.col("sensor_id"), F.col("metric")).alias("table_name"),
        F.col("json").alias("series_body"), F.col("n_points").alias("n_values"))


def _late_body(current: DataFrame) -> DataFrame:
    """JSON body of /lateEvents: every late row in time order, or ``[{}]``
    when some row lacks a cell. The body is one value, so it is built in one
    group; ``late_log_jsonl`` is the per-row export for large logs."""
    rows = late_log(current)
    obj = json_object(("sensor-id", F.col("sensor_id")), ("time", utc_text(F.col("epoch_s"))),
                      ("value", F.col("value")))
    body = rows.agg(
        F.max((F.col("sensor_id").isNull() | F.col("value").isNull()).cast("int")).alias("gap"),
        F.sort_array(F.collect_list(F.struct(F.col("epoch_s"), obj.alias("j")))).alias("pts"))
    return body.select(
        F.lit(LATE_TABLE).alias("table_name"),
        F.when(F.col("gap") == 1, F.lit("[{}]"))
        .otherwise(F.concat(F.lit("["), F.array_join(F.col("pts.j"), ","), F.lit("]")))
        .alias("late_body"))


def _outcomes(requests: DataFrame, points: DataFrame) -> DataFrame:
    resolved = requests.select("*", *resolve_path(F.col("path")))
    with_points = resolved.join(points, "table_name", "left")
    outcome = (
        F.when(F.col("route") == "late", F.lit("late"))
        .when(F.col("route") == "series",
              F.when(F.col("metric").isNull(), F.lit("unknown_metric"))
              .when(F.col("n_points").isNull(), F.lit("unknown_sensor"))
              .otherwise(F.lit("series")))
        .otherwise(F.lit("no_route"))
    )
    return with_points.withColumn("outcome", outcome)


def series_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request path with its request count and JSON body."""
    paths = tables.requests(spark, data_dir).groupBy("path").agg(F.count(F.lit(1)).alias("n_requests"))
    # Only cells of requested tables go on to be compacted, counted and written out.
    wanted = paths.select(*resolve_path(F.col("path"))).select("table_name").where("table_name is not null").distinct()
    asked = current_cells(tables.series_cells(spark, data_dir).join(wanted, "table_name", "left_semi"))
    resolved = _outcomes(paths, table_points(asked))
    bodies = resolved.join(_series_bodies(asked), "table_name", "left").join(
        _late_body(asked), "table_name", "left")
    body = (
        F.when(F.col("outcome") == "late", F.col("late_body"))
        .when(F.col("outcome") == "unknown_metric", F.lit("[]"))
        .when(F.col("outcome") == "unknown_sensor", F.lit("[{}]"))
        # A row without a value cell spoils the whole series.
        .when(F.col("outcome") == "series",
              F.when(F.col("n_values") == F.col("n_points"), F.col("series_body")).otherwise(F.lit("[{}]")))
    )
    return bodies.select("path", F.col("n_requests").cast("bigint"), body.alias("body"))


def api_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and outcome: series, late, unknown_metric,
    unknown_sensor or no_route."""
    current = current_cells(tables.series_cells(spark, data_dir))
    requests = tables.requests(spark, data_dir).select("request_ts", "path")
    resolved = _outcomes(requests, table_points(current))
    return resolved.groupBy(utc_day_of(F.col("request_ts")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("n"))


def top_requested_series(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` series requested most often (existing or not)."""
    requests = tables.requests(spark, data_dir).select(*resolve_path(F.col("path")))
    counts = (requests.where((F.col("route") == "series") & F.col("metric").isNotNull())
              .groupBy("sensor_id", "metric").agg(F.count(F.lit(1)).alias("n_requests")))
    top = counts.orderBy(F.desc("n_requests"), "sensor_id", "metric").limit(k)
    order = Window.orderBy(F.desc("n_requests"), "sensor_id", "metric")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "sensor_id", "metric", F.col("n_requests").cast("bigint"))


def panel_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric panel's distinct target token: the sensor it resolves to,
    how many points that series holds and how often the token repeats."""
    panels = tables.panels(spark, data_dir).where(F.col("metric").isin(*METRICS))
    tokens = (panels.select("panel_id", "metric", F.explode("targets").alias("token"))
              .groupBy("panel_id", "metric", "token").agg(F.count(F.lit(1)).alias("n_copies")))
    resolved = tokens.withColumn("sensor_id", sensor_from_token(F.col("token"))).withColumn(
        "table_name", series_table(F.col("sensor_id"), F.col("metric")))
    points = table_points(tables.series_cells(spark, data_dir))
    return resolved.join(points, "table_name", "left").select(
        "panel_id", "token", "sensor_id",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.col("n_copies").cast("int").alias("n_copies"))


def _panel_days(panels: DataFrame, now: int, first_s: int) -> DataFrame:
    """Each panel with every UTC day its range [now - range_s, now] touches, from the
    first stored day on, so points can be joined on the day and then filtered exactly."""
    lo = F.coalesce(F.try_subtract(F.lit(now).cast("bigint"), "range_s"), F.lit(first_s).cast("bigint"))
    begin = F.greatest(lo, F.lit(first_s).cast("bigint"))
    return panels.withColumn("lo_s", lo).where(begin <= now).withColumn(
        "day", F.explode(F.sequence(utc_day(begin), utc_day(F.lit(now).cast("bigint")))))


def dashboard_refresh(spark: SparkSession, data_dir: str, now: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Points every panel shows: its targets' metric series, or the late log,
    within [now - range_s, now]. ``now`` defaults to the current second."""
    now = int(time.time()) if now is None else int(now)
    if store_dir:
        seconds = store.stored_metrics(spark, store_dir).select("epoch_s").union(store.stored_late_log(spark, store_dir).select("epoch_s"))
    else:
        seconds = tables.series_cells(spark, data_dir).select(row_seconds(F.col("row_key")).alias("epoch_s"))
    first = seconds.agg(F.min("epoch_s")).first()[0]
    first = now if first is None else first
    panels = tables.panels(spark, data_dir).where(F.col("range_s") >= 0)

    metric_panels = (panels.where(F.col("metric").isin(*METRICS))
                     .select("panel_id", "metric", "range_s", F.explode("targets").alias("token"))
                     .select("panel_id", "metric", "range_s",
                             sensor_from_token(F.col("token")).alias("sensor_id"))
                     .distinct())
    series = _panel_days(metric_panels, now, first).join(
        stored_metrics(spark, data_dir, store_dir), ["sensor_id", "metric", "day"])
    series_points = series.where(F.col("epoch_s").between(F.col("lo_s"), F.lit(now))).select(
        "panel_id", "sensor_id", "epoch_s", "value")

    late_panels = _panel_days(panels.where(F.col("metric") == "late").select("panel_id", "range_s"), now, first)
    late = late_rows(spark, data_dir, store_dir).select("epoch_s", "sensor_id", F.col("value").alias("value_text"), "day")
    late_points = (late_panels.join(late, "day")
                   .where(F.col("epoch_s").between(F.col("lo_s"), F.lit(now)))
                   .select("panel_id", "sensor_id", "epoch_s", number_text(F.col("value_text")).alias("value")))
    return series_points.unionByName(late_points)


# Reference SQL (DuckDB) for the request and dashboard queries.
_RESOLVED_SQL = STORE_SQL + r""", requests AS (
  SELECT *,
    CASE WHEN path = '/lateEvents' THEN 'late'
         WHEN regexp_full_match(path, '/([^/]+)/([^/]+)') THEN 'series' END AS route,
    regexp_extract(path, '^/([^/]+)/([^/]+)$', 1) AS token,
    regexp_extract(path, '^/([^/]+)/([^/]+)$', 2) AS raw_metric
  FROM series_requests
), resolved AS (
  SELECT *,
    CASE WHEN route = 'series' THEN 'sensor_' || replace(token, 'sensor', '') END AS sensor_id,
    CASE WHEN route = 'late' THEN 'late'
         WHEN route = 'series' AND raw_metric IN ('max', 'min', 'avg', 'sum') THEN raw_metric END AS metric
  FROM requests
), looked_up AS (
  SELECT r.*, p.n_points AS found_points,
    CASE WHEN r.metric = 'late' THEN 'late_events'
         WHEN r.metric IS NOT NULL THEN r.sensor_id || '_' || r.metric || '_values' END AS table_name
  FROM resolved r LEFT JOIN table_points p
    ON p.table_name = CASE WHEN r.metric = 'late' THEN 'late_events'
                           WHEN r.metric IS NOT NULL THEN r.sensor_id || '_' || r.metric || '_values' END
)
"""
SERIES_LOOKUP_SQL = _RESOLVED_SQL + """
SELECT request_id, sensor_id, metric,
       CASE WHEN metric IS NOT NULL THEN coalesce(found_points, 0) END AS n_points
FROM looked_up
"""
API_REQUEST_STATS_SQL = _RESOLVED_SQL + """
SELECT CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN route = 'late' THEN 'late'
            WHEN route = 'series' AND metric IS NULL THEN 'unknown_metric'
            WHEN route = 'series' AND found_points IS NULL THEN 'unknown_sensor'
            WHEN route = 'series' THEN 'series' ELSE 'no_route' END AS outcome,
       count(*) AS n
FROM looked_up GROUP BY ALL
"""
TOP_REQUESTED_SERIES_SQL = _RESOLVED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, sensor_id, metric) AS INTEGER) AS rank,
       sensor_id, metric, n_requests
FROM (SELECT sensor_id, metric, count(*) AS n_requests FROM looked_up
      WHERE route = 'series' AND metric IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20
"""
PANEL_TARGET_CHECK_SQL = STORE_SQL + """
, tokens AS (
  SELECT panel_id, metric, token, count(*) AS n_copies
  FROM (SELECT panel_id, metric, unnest(targets) AS token FROM dashboard_panels
        WHERE metric IN ('max', 'min', 'avg', 'sum'))
  GROUP BY ALL
)
SELECT t.panel_id, t.token, 'sensor_' || replace(t.token, 'sensor', '') AS sensor_id,
       coalesce(p.n_points, 0) AS n_points, CAST(t.n_copies AS INTEGER) AS n_copies
FROM tokens t LEFT JOIN table_points p
  ON p.table_name = 'sensor_' || replace(t.token, 'sensor', '') || '_' || t.metric || '_values'
"""
DASHBOARD_REFRESH_SQL = STORE_SQL + """
, panel_series AS (
  SELECT DISTINCT panel_id, metric, range_s, 'sensor_' || replace(token, 'sensor', '') AS sensor_id
  FROM (SELECT panel_id, metric, range_s, unnest(targets) AS token FROM dashboard_panels
        WHERE metric IN ('max', 'min', 'avg', 'sum'))
)
SELECT p.panel_id, m.sensor_id, m.epoch_s, m.value
FROM panel_series p JOIN metric_cells m ON m.sensor_id = p.sensor_id AND m.metric = p.metric, as_of
WHERE m.epoch_s BETWEEN as_of_s - p.range_s AND as_of_s
UNION ALL
SELECT p.panel_id, l.sensor_id, l.epoch_s, {number} AS value
FROM dashboard_panels p JOIN late_log l ON true, as_of
WHERE p.metric = 'late' AND l.epoch_s BETWEEN as_of_s - p.range_s AND as_of_s
""".replace("{number}", number_sql("l.value"))
