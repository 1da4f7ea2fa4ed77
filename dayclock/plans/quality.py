"""Input-quality and delivery checks over raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.functions.timeparts import utc_day, utc_day_of, whole_seconds, window_no
from dayclock.operators.parse import parse_messages
from dayclock.plans.readings import CLASSIFIED_READINGS_SQL, classified_readings, classified_readings_sql
from dayclock.sources import tables


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per broker day and reason, with their share of all
    messages of that broker day."""
    parsed = parse_messages(tables.messages(spark, data_dir))
    counts = parsed.groupBy(utc_day_of(F.col("broker_ts")).alias("day"), "error").agg(
        F.count(F.lit(1)).alias("n"))
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return counts.select("day", "error", "n", (F.col("n") / day_total).alias("share")).where(
        F.col("error").isNotNull())


def _lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_messages(tables.messages(spark, data_dir)).where(F.col("error").isNull())
    return parsed.withColumn("lag_s", F.try_subtract(whole_seconds(F.col("broker_ts")), F.col("epoch_s")))


def ingest_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event day: seconds from event to broker (min, max, mean)."""
    return _lagged(spark, data_dir).groupBy("sensor_id", utc_day(F.col("epoch_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("avg_lag_s"))


def approx_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag per broker day."""
    lagged = _lagged(spark, data_dir)
    stats = lagged.groupBy(utc_day_of(F.col("broker_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return stats.select("day", "n", F.col("q")[0].alias("p50_lag_s"),
                        F.col("q")[1].alias("p95_lag_s"), F.col("q")[2].alias("p99_lag_s"))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings received more than once: same sensor, second and value.

    Values group as doubles: 9.5 and 9.50 match, NaN matches NaN, and 0.0
    matches -0.0 (grouping normalises them).
    """
    parsed = parse_messages(tables.messages(spark, data_dir)).where(F.col("error").isNull())
    groups = parsed.groupBy("sensor_id", "epoch_s", "value").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return groups.where(F.col("n_copies") >= 2)


def sensor_gaps(spark: SparkSession, data_dir: str, gap_s: int = 1800, bucket_s: int = 3600) -> DataFrame:
    """Stretches longer than ``gap_s`` without an on-time reading, per sensor.

    Distinct seconds are split into buckets of ``bucket_s`` seconds: a bucket
    holds at most ``bucket_s`` distinct seconds of one sensor, so no task is
    overloaded however hot a sensor is. Gaps inside a bucket come from a
    window over the bucket; gaps across buckets from a window over the small
    per-bucket first/last table.
    """
    on_time = classified_readings(spark, data_dir).where(~F.col("is_late"))
    seconds = on_time.select("sensor_id", "epoch_s").distinct().withColumn("bucket", window_no(F.col("epoch_s"), bucket_s))
    in_bucket = Window.partitionBy("sensor_id", "bucket").orderBy("epoch_s")
    inner = seconds.select(
        "sensor_id", F.lag("epoch_s").over(in_bucket).alias("gap_start_s"), F.col("epoch_s").alias("gap_end_s"))
    edges = seconds.groupBy("sensor_id", "bucket").agg(F.min("epoch_s").alias("first_s"),
                                                       F.max("epoch_s").alias("last_s"))
    across = edges.select(
        "sensor_id",
        F.lag("last_s").over(Window.partitionBy("sensor_id").orderBy("bucket")).alias("gap_start_s"),
        F.col("first_s").alias("gap_end_s"))
    # A gap too long for a 64-bit number is given as the longest one.
    length = F.coalesce(F.try_subtract("gap_end_s", "gap_start_s"), F.lit(2**63 - 1))
    gaps = inner.unionByName(across).where("gap_start_s is not null").withColumn("gap_s", length)
    return gaps.where(F.col("gap_s") > gap_s).select("sensor_id", "gap_start_s", "gap_end_s", "gap_s")


# Reference SQL (DuckDB) for the quality checks.
_PARSED = CLASSIFIED_READINGS_SQL.split("), valid AS (")[0] + ")\n"
REJECT_REASONS_DAILY_SQL = _PARSED + """
SELECT day, error, n, n / sum(n) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, error, count(*) AS n
  FROM parsed GROUP BY ALL) QUALIFY error IS NOT NULL
"""
_LAGGED = _PARSED + """, lagged AS (
  SELECT *, CAST(floor(epoch_us(broker_ts) / 1000000) AS BIGINT) - epoch_s AS lag_s,
         DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS event_day
  FROM parsed WHERE error IS NULL
)
"""
INGEST_LAG_STATS_SQL = _LAGGED + """
SELECT sensor_id, event_day AS day, count(*) AS n, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s,
       avg(lag_s) AS avg_lag_s
FROM lagged GROUP BY sensor_id, event_day
"""
DUPLICATE_READINGS_SQL = _PARSED + """
SELECT sensor_id, epoch_s, value, n_copies, first_seq, last_seq FROM (
  SELECT sensor_id, epoch_s, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value,
         count(*) AS n_copies, min(seq) AS first_seq, max(seq) AS last_seq
  FROM parsed WHERE error IS NULL
  GROUP BY sensor_id, epoch_s, CASE WHEN value = 0 THEN 0.0 ELSE value END
) WHERE n_copies >= 2
"""
SENSOR_GAPS_SQL = classified_readings_sql() + """
SELECT sensor_id, gap_start_s, gap_end_s, gap_end_s - gap_start_s AS gap_s FROM (
  SELECT sensor_id, lag(epoch_s) OVER (PARTITION BY sensor_id ORDER BY epoch_s) AS gap_start_s,
         epoch_s AS gap_end_s
  FROM (SELECT DISTINCT sensor_id, epoch_s FROM readings WHERE NOT is_late)
) WHERE gap_end_s - gap_start_s > 1800
"""
