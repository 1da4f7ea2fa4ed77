"""The key-value store export: current cell versions and typed series.

The store holds one table per sensor and metric (``sensor_<n>_<metric>_values``,
cell ``cf:<metric>_val``) and one shared ``late_events`` table (cells
``cf:sensor`` and ``cf:value``); every row key is ``cf:<epoch seconds>``.
The export has one row per cell version; the newest version is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclock.functions.numbers import number_text, whole_number
from dayclock.functions.timeparts import utc_day

METRICS = ("max", "min", "avg", "sum")
LATE_TABLE = "late_events"
SERIES_TABLE = r"^(.+)_(max|min|avg|sum)_values\z"
CELL_KEY = ["table_name", "row_key", "qualifier"]


def row_seconds(row_key: Column) -> Column:
    """The integer after ``cf:`` in a row key, else null."""
    return F.when(row_key.startswith("cf:"), whole_number(F.substring(row_key, 4, 1 << 30)))


def series_table(sensor_id: Column, metric: Column) -> Column:
    """Store table name of a sensor's metric series."""
    return F.concat(sensor_id, F.lit("_"), metric, F.lit("_values"))


def current_cells(cells: DataFrame) -> DataFrame:
    """The current (newest ``cell_ts``) version of every cell, columns unchanged.

    An aggregation rather than a ranking window: versions of a cell collapse
    map-side, so only one candidate per cell and task is shuffled. Versions
    with equal ``cell_ts`` are copies of each other.
    """
    newest = cells.groupBy(*CELL_KEY).agg(
        F.max(F.struct("cell_ts", "cell_value")).alias("v"))
    return newest.select(*CELL_KEY, F.col("v.cell_value").alias("cell_value"),
                         F.col("v.cell_ts").alias("cell_ts"))


def metric_cells(current: DataFrame) -> DataFrame:
    """Current metric cells as sensor_id, metric, epoch_s, value_text, value, day.

    Only ``cf:<metric>_val`` cells of ``<sensor>_<metric>_values`` tables
    whose name starts with ``sensor_``; the sensor id is kept as written.
    """
    metric = F.regexp_extract("table_name", SERIES_TABLE, 2)
    sensor = F.regexp_extract("table_name", SERIES_TABLE, 1)
    return (
        current.where(F.col("table_name").startswith("sensor_")
                      & F.col("table_name").rlike(SERIES_TABLE)
                      & (F.col("qualifier") == F.concat(F.lit("cf:"), metric, F.lit("_val"))))
        .select(
            sensor.alias("sensor_id"),
            metric.alias("metric"),
            row_seconds(F.col("row_key")).alias("epoch_s"),
            F.col("cell_value").alias("value_text"),
            number_text(F.col("cell_value")).alias("value"),
        )
        .withColumn("day", utc_day(F.col("epoch_s")))
    )


def late_log(cells: DataFrame) -> DataFrame:
    """Current late-log rows: row_key, epoch_s, sensor_id and value texts.

    One row per row key of ``late_events``; a missing cell gives null.
    ``cells`` may hold every version or only current ones: the newest
    version of each qualifier is taken in the same aggregation, so raw
    versions need a single shuffle.
    """
    def newest(qualifier: str) -> Column:
        return F.max(F.when(F.col("qualifier") == qualifier,
                            F.struct("cell_ts", "cell_value")))

    rows = cells.where(F.col("table_name") == LATE_TABLE).groupBy("row_key").agg(
        newest("cf:sensor").alias("s"), newest("cf:value").alias("v"))
    return rows.select(
        "row_key",
        row_seconds(F.col("row_key")).alias("epoch_s"),
        F.col("s.cell_value").alias("sensor_id"),
        F.col("v.cell_value").alias("value"),
    )


def table_points(cells: DataFrame) -> DataFrame:
    """Number of distinct row keys per store table (all versions count once)."""
    return cells.groupBy("table_name").agg(F.countDistinct("row_key").alias("n_points"))


def sensor_from_token(token: Column) -> Column:
    """Sensor id a request token names: ``sensor_`` then the token with every
    ``sensor`` removed (``sensor1`` and ``1`` give ``sensor_1``)."""
    return F.concat(F.lit("sensor_"), F.replace(token, F.lit("sensor"), F.lit("")))


def number_sql(text: str) -> str:
    """Reference SQL (DuckDB) reading ``text`` as a number as the readings do."""
    t = f"regexp_replace({text}, '^[\\s\\p{{Cc}}\\p{{Z}}]+|[\\s\\p{{Cc}}\\p{{Z}}]+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '\\+?inf(inity)?') THEN 'Infinity'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-Infinity'::DOUBLE END"
    )


# Reference SQL (DuckDB) prefix: current cell versions, typed metric cells,
# the late log and the number of row keys per table.
STORE_SQL = f"""
WITH cur AS (
  SELECT table_name, row_key, qualifier, arg_max(cell_value, cell_ts) AS cell_value, max(cell_ts) AS cell_ts
  FROM series_cells GROUP BY table_name, row_key, qualifier
), keyed AS (
  SELECT *, CASE WHEN starts_with(row_key, 'cf:') AND regexp_full_match(substr(row_key, 4), '[+-]?[0-9]+')
                 THEN TRY_CAST(substr(row_key, 4) AS BIGINT) END AS epoch_s,
         regexp_extract(table_name, '^(.+)_(max|min|avg|sum)_values$', 1) AS t_sensor,
         regexp_extract(table_name, '^(.+)_(max|min|avg|sum)_values$', 2) AS t_metric
  FROM cur
), metric_cells AS (
  SELECT t_sensor AS sensor_id, t_metric AS metric, epoch_s, cell_value AS value_text,
         {number_sql('cell_value')} AS value,
         DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day
  FROM keyed
  WHERE starts_with(table_name, 'sensor_') AND t_metric <> '' AND qualifier = 'cf:' || t_metric || '_val'
), late_log AS (
  SELECT row_key, any_value(epoch_s) AS epoch_s,
         max(cell_value) FILTER (WHERE qualifier = 'cf:sensor') AS sensor_id,
         max(cell_value) FILTER (WHERE qualifier = 'cf:value') AS value
  FROM keyed WHERE table_name = 'late_events' GROUP BY row_key
), table_points AS (
  SELECT table_name, count(DISTINCT row_key) AS n_points FROM series_cells GROUP BY table_name
), as_of AS (
  SELECT max(epoch_s) - (((max(epoch_s) % 86400) + 86400) % 86400) AS as_of_s FROM metric_cells
)
"""
