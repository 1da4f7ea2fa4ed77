"""The shared readings pipeline: parse, windows, lateness and, where reported, the clock.

``classified_readings`` is the common input of every daily statistic: valid
readings with their window, whether they were late, and whether the window has
closed. ``clocked_readings`` also says which clock each reading was judged against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayclock.functions.timeparts import DAY_S
from dayclock.operators.clock import attach_clock, bucket_width, seq_range
from dayclock.operators.parse import readings_of
from dayclock.operators.windows import assign_windows, mark_lateness
from dayclock.sources import tables


def shuffle_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size work units."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return 200


def classify(spark: SparkSession, messages: DataFrame, size_s: int = DAY_S, delay_s: int = 0) -> DataFrame:
    """Valid readings of ``messages`` with window columns, closing_seq, is_late and
    closed. ``delay_s`` is a watermark delay: a window closes once the clock reaches
    its end plus the delay."""
    return assign_windows(mark_lateness(spark, readings_of(messages), size_s, delay_s), size_s)


def with_clock(spark: SparkSession, messages: DataFrame, readings: DataFrame, width: int | None = None) -> DataFrame:
    """Add ``clock_s`` to the valid readings of ``messages``."""
    if width is None:
        width = bucket_width(seq_range(messages.select("seq")), shuffle_parallelism(spark))
    return attach_clock(readings, width)


def classified_readings(spark: SparkSession, data_dir: str, size_s: int = DAY_S,
                        delay_s: int = 0) -> DataFrame:
    """``classify`` over the sensor_messages table of ``data_dir``."""
    return classify(spark, tables.messages(spark, data_dir), size_s, delay_s)


def clocked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``classified_readings`` with clock_s."""
    messages = tables.messages(spark, data_dir)
    return with_clock(spark, messages, classify(spark, messages))


# Reference SQL (DuckDB) for the classified readings: the same parse rules,
# a single global running maximum in seq order as the clock, day windows and
# lateness. Queries over the readings extend it with their own SELECT.
CLASSIFIED_READINGS_SQL = r"""
WITH parts AS (
  SELECT seq, broker_ts, line, string_split(line, '|') AS f FROM sensor_messages
), fields AS (
  SELECT seq, broker_ts, line, len(f) AS nf, f[1] AS id,
         regexp_replace(f[2], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g') AS ts_text,
         regexp_replace(f[3], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g') AS v_text
  FROM parts
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS epoch,
    CASE WHEN regexp_full_match(v_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(v_text AS DOUBLE)
         WHEN regexp_full_match(lower(v_text), '[+-]?nan') THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(lower(v_text), '\+?inf(inity)?') THEN 'Infinity'::DOUBLE
         WHEN regexp_full_match(lower(v_text), '-inf(inity)?') THEN '-Infinity'::DOUBLE
    END AS val
  FROM fields
), parsed AS (
  SELECT seq, broker_ts, line,
    CASE WHEN line IS NULL OR nf < 3 THEN 'missing_field'
         WHEN contains(id, ',') THEN 'bad_sensor_id'
         WHEN epoch IS NULL THEN 'bad_timestamp'
         WHEN val IS NULL THEN 'bad_value' END AS error,
    id AS sensor_id, epoch AS epoch_s, val AS value
  FROM typed
), valid AS (
  SELECT seq, broker_ts, sensor_id, epoch_s, value,
         epoch_s - (((epoch_s % {size}) + {size}) % {size}) AS window_start_s
  FROM parsed WHERE error IS NULL
), clocked AS (
  SELECT *, window_start_s + {size} AS window_end_s,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_s,
         max(epoch_s) OVER () AS final_clock_s
  FROM valid
), readings AS (
  SELECT *, coalesce(window_end_s <= clock_s, false) AS is_late,
         window_end_s <= final_clock_s AS closed,
         to_timestamp(window_start_s) AS window_start, to_timestamp(window_end_s) AS window_end
  FROM clocked
)
"""


def classified_readings_sql(size_s: int = DAY_S) -> str:
    """The reference SQL prefix for windows of ``size_s`` seconds."""
    return CLASSIFIED_READINGS_SQL.replace("{size}", str(int(size_s)))
