"""Fleet-wide and per-sensor analytics over the classified readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.functions.timeparts import DAY_S, utc_day
from dayclock.operators.aggregates import high_key, low_key
from dayclock.plans.daily import closed_on_time, window_summary
from dayclock.plans.readings import classified_readings, classified_readings_sql
from dayclock.plans.readings_views import parse_readings
from dayclock.sources import tables


def _day(col: str = "window_start_s") -> Column:
    return utc_day(F.col(col)).alias("day")


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: reporting sensors, readings, late readings, mean on-time value."""
    readings = classified_readings(spark, data_dir)
    on_time = ~F.col("is_late")
    return readings.groupBy("window_start_s").agg(
        F.max("closed").alias("closed"),
        F.countDistinct("sensor_id").alias("n_sensors"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("is_late").cast("bigint")).alias("n_late"),
        F.avg(F.when(on_time, F.col("value"))).alias("avg_value"),
    ).select(_day(), "closed", "n_sensors", "n_readings", "n_late", "avg_value")


def fleet_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed day: the fleet's highest and lowest on-time reading."""
    readings = closed_on_time(spark, data_dir)
    hi = F.struct(high_key().alias("k"), F.col("sensor_id").alias("s"))
    lo = F.struct(low_key().alias("k"), F.col("sensor_id").alias("s"))
    best = readings.groupBy("window_start_s").agg(F.max(hi).alias("hi"), F.min(lo).alias("lo"))
    return best.select(
        _day(),
        F.col("hi.s").alias("max_sensor_id"), F.col("hi.k.t").alias("max_epoch_s"),
        F.col("hi.k.v").alias("max_value"),
        F.col("lo.s").alias("min_sensor_id"), F.col("lo.k.t").alias("min_epoch_s"),
        F.col("lo.k.v").alias("min_value"),
    )


def top_sensors_daily_max(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sensors with the highest daily maximum, per closed day."""
    summary = window_summary(spark, data_dir)
    order = Window.partitionBy("window_start").orderBy(F.desc("max_value"), "sensor_id")
    ranked = summary.select("window_start", "sensor_id", "max_value",
                            F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        utc_day(F.unix_seconds("window_start")).alias("day"),
        F.col("rank").cast("int"), "sensor_id", "max_value")


def _daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = window_summary(spark, data_dir)
    return summary.select(
        "sensor_id", "n", "sum_value", "avg_value",
        F.floor(F.unix_seconds("window_start") / DAY_S).cast("bigint").alias("day_n"))


def rolling_7day_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and closed day: count and mean of on-time readings over that
    day and the six before it (a mean over readings, not of daily means)."""
    days = _daily_rows(spark, data_dir)
    week = Window.partitionBy("sensor_id").orderBy("day_n").rangeBetween(-6, 0)
    n = F.sum("n").over(week)
    return days.select(
        "sensor_id", F.date_from_unix_date(F.col("day_n").cast("int")).alias("day"),
        n.cast("bigint").alias("n_7d"), (F.sum("sum_value").over(week) / n).alias("avg_7d"))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each sensor's daily mean against the day before."""
    days = _daily_rows(spark, data_dir)
    prev = Window.partitionBy("sensor_id").orderBy("day_n")
    with_prev = days.select(
        "sensor_id", "day_n", "avg_value",
        F.lag("day_n").over(prev).alias("prev_day_n"),
        F.lag("avg_value").over(prev).alias("prev_avg_value"))
    return with_prev.where(F.col("prev_day_n") == F.col("day_n") - 1).select(
        "sensor_id", F.date_from_unix_date(F.col("day_n").cast("int")).alias("day"),
        "avg_value", "prev_avg_value", (F.col("avg_value") - F.col("prev_avg_value")).alias("change"))


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def value_histogram_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time finite values per closed day in bins one unit wide.

    Doubles of 2^53 or more in size are whole numbers, and are their own bin.
    """
    readings = closed_on_time(spark, data_dir).where(_finite(F.col("value")))
    low = F.when(F.abs("value") < 2.0**53, F.floor("value").cast("double")).otherwise(F.col("value"))
    return readings.groupBy("window_start_s", low.alias("bin_low")).agg(
        F.count(F.lit(1)).alias("n")).select(_day(), "bin_low", "n")


# Parts of a sensor's day that meet its statistics in tasks of their own.
SPREAD = 16


def reading_zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """On-time readings more than ``threshold`` population standard deviations
    from their sensor's daily mean (windows of finite values, n >= 2, s > 0).

    Window statistics are an aggregate joined back to the readings, not a
    window function. Each is repeated for ``SPREAD`` parts of its readings, so a
    sensor's busy day meets its statistics in several tasks.
    """
    readings = closed_on_time(spark, data_dir)
    keys = ["sensor_id", "window_start_s"]
    stats = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("m"),
        F.stddev_pop("value").alias("s"),
        F.min(_finite(F.col("value")).cast("int")).alias("all_finite"),
    ).where((F.col("n") >= 2) & (F.col("all_finite") == 1) & (F.col("s") > 0))
    part = F.pmod("seq", F.lit(SPREAD)).cast("int")
    parts = stats.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = readings.select("seq", *keys, "window_start", "value", part.alias("part")).join(parts, [*keys, "part"])
    z = (F.col("value") - F.col("m")) / F.col("s")
    return joined.where(F.abs(F.col("value") - F.col("m")) > F.lit(threshold) * F.col("s")).select(
        "seq", "sensor_id", "window_start", "value", z.alias("zscore"))


def site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time statistics per site, registered sensors only.

    Readings are first reduced to one row per sensor and day, and only that
    small table meets the roster: the join never sees raw readings, so a
    large roster or a hot sensor does not skew it.
    """
    readings = closed_on_time(spark, data_dir)
    per_sensor = readings.groupBy("sensor_id", "window_start_s").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.sum("value").alias("total"))
    roster = tables.roster(spark, data_dir).select("sensor_id", "site")
    joined = per_sensor.join(roster, "sensor_id")
    return joined.groupBy("site", "window_start_s").agg(
        F.count(F.lit(1)).alias("n_sensors"),
        F.sum("n").alias("n"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("avg_value"),
    ).select("site", _day(), "n_sensors", "n", "min_value", "max_value", "avg_value")


def late_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sensor's readings per UTC day that arrived too late."""
    readings = classified_readings(spark, data_dir)
    per_day = readings.groupBy("sensor_id", "window_start_s").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("is_late").cast("bigint")).alias("n_late"))
    return per_day.select("sensor_id", _day(), "n_readings", "n_late",
                          (F.col("n_late") / F.col("n_readings")).alias("late_share"))


def silent_sensors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors with no on-time reading on a day the fleet reported.

    Fleet days run from the earliest to the latest on-time UTC day; each
    roster sensor's days are generated with ``sequence`` (no join fan-out),
    then the days it did report are removed with an anti join.
    """
    readings = classified_readings(spark, data_dir).where(~F.col("is_late"))
    present = readings.select("sensor_id", utc_day(F.col("epoch_s")).alias("day")).distinct()
    span = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where("lo is not null")
    roster_days = tables.roster(spark, data_dir).select("sensor_id").join(F.broadcast(span)).select(  # one row
        "sensor_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    return roster_days.join(present, ["sensor_id", "day"], "left_anti")


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor on the roster or with a valid reading: registration,
    readings, late readings and first and last event second."""
    readings = classified_readings(spark, data_dir)
    stats = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("is_late").cast("bigint")).alias("n_late"),
        F.min("epoch_s").alias("first_epoch_s"),
        F.max("epoch_s").alias("last_epoch_s"))
    roster = tables.roster(spark, data_dir).select("sensor_id", F.lit(True).alias("on_roster"))
    joined = stats.join(roster, "sensor_id", "full_outer")
    return joined.select(
        "sensor_id", F.coalesce("on_roster", F.lit(False)).alias("on_roster"),
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        "first_epoch_s", "last_epoch_s")


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's reading with the largest epoch_s (largest seq on ties)."""
    readings = classified_readings(spark, data_dir)
    newest = readings.groupBy("sensor_id").agg(
        F.max(F.struct("epoch_s", "seq", "value", "is_late")).alias("r"))
    return newest.select("sensor_id", "r.seq", "r.epoch_s", "r.value", "r.is_late")


def retired_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of registered sensors stamped at or after retirement or
    before installation."""
    readings = parse_readings(spark, data_dir)
    roster = tables.roster(spark, data_dir).select("sensor_id", "installed_ts", "retired_ts")
    joined = readings.join(roster, "sensor_id")
    reason = (F.when(F.col("event_time") >= F.col("retired_ts"), F.lit("retired"))
              .when(F.col("event_time") < F.col("installed_ts"), F.lit("not_installed")))
    return joined.select("seq", "sensor_id", "event_time", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def _quantile_or_nan(approx: Column, p: float, n: Column, n_nan: Column, n_inf: Column) -> Column:
    """Undo the NaN -> +Infinity substitution used for approximate quantiles:
    NaN ranks above every number, so a rank beyond the non-NaN values is NaN."""
    rank = F.ceil(F.lit(p) * n)
    beyond = rank > (n - n_nan)
    inf = F.lit(float("inf"))
    return F.when((approx == inf) & (beyond | (n_inf == 0)), F.lit(float("nan"))).otherwise(approx)


def approx_daily_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of on-time values per sensor and
    closed day (mergeable sketches, rank error about n / accuracy)."""
    readings = closed_on_time(spark, data_dir)
    v = F.col("value")
    ranked_value = F.when(F.isnan(v), F.lit(float("inf"))).otherwise(v)
    stats = readings.groupBy("sensor_id", "window_start_s", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.isnan(v).cast("bigint")).alias("n_nan"),
        F.sum((v == F.lit(float("inf"))).cast("bigint")).alias("n_inf"),
        F.percentile_approx(ranked_value, [0.5, 0.95], accuracy).alias("q"))
    return stats.select(
        "sensor_id", "window_start", "n",
        _quantile_or_nan(F.col("q")[0], 0.5, F.col("n"), F.col("n_nan"), F.col("n_inf")).alias("median_value"),
        _quantile_or_nan(F.col("q")[1], 0.95, F.col("n"), F.col("n_nan"), F.col("n_inf")).alias("p95_value"))


def approx_distinct_sensors_daily(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Valid readings and approximately distinct sensors per UTC day.

    HLL sketches merge across tasks; at small cardinalities they keep exact
    lists, so few sensors are counted exactly.
    """
    readings = parse_readings(spark, data_dir)
    return readings.groupBy(utc_day(F.col("epoch_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        # The sketch skips empty strings, and the empty id is a valid sensor:
        # prefix every id so distinct ids stay distinct and none is empty.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("sensor_id")), lg_k))
        .alias("n_sensors"))


# Reference SQL (DuckDB) for the fleet analytics.
_R = classified_readings_sql()
_DAY = "DATE '1970-01-01' + CAST(floor(window_start_s / 86400) AS INTEGER)"
_CLOSED_ON_TIME = "FROM readings WHERE NOT is_late AND closed"
FLEET_DAILY_SUMMARY_SQL = _R + f"""
SELECT {_DAY} AS day, bool_or(closed) AS closed, count(DISTINCT sensor_id) AS n_sensors,
       count(*) AS n_readings, count(*) FILTER (WHERE is_late) AS n_late,
       avg(value) FILTER (WHERE NOT is_late) AS avg_value
FROM readings GROUP BY window_start_s
"""
FLEET_DAILY_EXTREMES_SQL = _R + f"""
SELECT {_DAY} AS day,
       first(sensor_id ORDER BY value DESC, seq) AS max_sensor_id,
       first(epoch_s ORDER BY value DESC, seq) AS max_epoch_s, max(value) AS max_value,
       first(sensor_id ORDER BY value ASC, seq) AS min_sensor_id,
       first(epoch_s ORDER BY value ASC, seq) AS min_epoch_s, min(value) AS min_value
{_CLOSED_ON_TIME} GROUP BY window_start_s
"""
_DAILY = _R + f""", daily AS (
  SELECT sensor_id, window_start_s, window_start_s // 86400 AS day_n, count(*) AS n,
         sum(value) AS sum_value, sum(value) / count(*) AS avg_value, max(value) AS max_value
  {_CLOSED_ON_TIME} GROUP BY sensor_id, window_start_s
)
"""
TOP_SENSORS_DAILY_MAX_SQL = _DAILY + f"""
SELECT {_DAY} AS day, CAST(rank AS INTEGER) AS rank, sensor_id, max_value FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start_s ORDER BY max_value DESC, sensor_id) AS rank
  FROM daily) WHERE rank <= 10
"""
ROLLING_7DAY_AVG_SQL = _DAILY + """
SELECT d.sensor_id, DATE '1970-01-01' + CAST(d.day_n AS INTEGER) AS day, sum(w.n) AS n_7d,
       sum(w.sum_value) / sum(w.n) AS avg_7d
FROM daily d JOIN daily w ON w.sensor_id = d.sensor_id AND w.day_n BETWEEN d.day_n - 6 AND d.day_n
GROUP BY d.sensor_id, d.day_n
"""
DAY_OVER_DAY_CHANGE_SQL = _DAILY + """
SELECT d.sensor_id, DATE '1970-01-01' + CAST(d.day_n AS INTEGER) AS day, d.avg_value,
       p.avg_value AS prev_avg_value, d.avg_value - p.avg_value AS change
FROM daily d JOIN daily p ON p.sensor_id = d.sensor_id AND p.day_n = d.day_n - 1
"""
VALUE_HISTOGRAM_DAILY_SQL = _R + f"""
SELECT {_DAY} AS day, floor(value) AS bin_low, count(*) AS n
{_CLOSED_ON_TIME} AND isfinite(value) GROUP BY window_start_s, floor(value)
"""
READING_ZSCORE_OUTLIERS_SQL = _R + f"""
, w AS (
  SELECT sensor_id, window_start_s, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s,
         bool_and(isfinite(value)) AS all_finite
  {_CLOSED_ON_TIME} GROUP BY sensor_id, window_start_s
)
SELECT r.seq, r.sensor_id, r.window_start, r.value, (r.value - w.m) / w.s AS zscore
FROM readings r JOIN w USING (sensor_id, window_start_s)
WHERE NOT r.is_late AND r.closed AND w.n >= 2 AND w.all_finite AND w.s > 0
  AND abs(r.value - w.m) > 3 * w.s
"""
SITE_DAILY_SUMMARY_SQL = _R + f"""
SELECT o.site, {_DAY} AS day, count(DISTINCT r.sensor_id) AS n_sensors, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM readings r JOIN sensor_roster o USING (sensor_id)
WHERE NOT is_late AND closed GROUP BY o.site, window_start_s
"""
LATE_RATE_DAILY_SQL = _R + f"""
SELECT sensor_id, {_DAY} AS day, count(*) AS n_readings, count(*) FILTER (WHERE is_late) AS n_late,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM readings GROUP BY sensor_id, window_start_s
"""
SILENT_SENSORS_DAILY_SQL = _R + f"""
, present AS (SELECT DISTINCT sensor_id, {_DAY} AS day FROM readings WHERE NOT is_late),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM present)
SELECT o.sensor_id, d.day FROM sensor_roster o, days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.sensor_id = o.sensor_id AND p.day = d.day)
"""
SENSOR_COVERAGE_SQL = _R + """
, stats AS (SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE is_late) AS n_late,
                   min(epoch_s) AS first_s, max(epoch_s) AS last_s FROM readings GROUP BY sensor_id)
SELECT coalesce(s.sensor_id, o.sensor_id) AS sensor_id, o.sensor_id IS NOT NULL AS on_roster,
       coalesce(s.n, 0) AS n_readings, coalesce(s.n_late, 0) AS n_late,
       s.first_s AS first_epoch_s, s.last_s AS last_epoch_s
FROM stats s FULL OUTER JOIN sensor_roster o ON o.sensor_id = s.sensor_id
"""
LATEST_READING_PER_SENSOR_SQL = _R + """
SELECT sensor_id, arg_max(seq, (epoch_s, seq)) AS seq, max(epoch_s) AS epoch_s,
       arg_max(value, (epoch_s, seq)) AS value, arg_max(is_late, (epoch_s, seq)) AS is_late
FROM readings GROUP BY sensor_id
"""
RETIRED_SENSOR_READINGS_SQL = _R + """
SELECT r.seq, r.sensor_id, make_timestamp(r.epoch_s * 1000000) AS event_time, r.value,
       CASE WHEN make_timestamptz(r.epoch_s * 1000000) >= o.retired_ts THEN 'retired'
            ELSE 'not_installed' END AS reason
FROM readings r JOIN sensor_roster o USING (sensor_id)
WHERE make_timestamptz(r.epoch_s * 1000000) >= o.retired_ts
   OR make_timestamptz(r.epoch_s * 1000000) < o.installed_ts
"""
APPROX_DISTINCT_SENSORS_DAILY_SQL = _R + f"""
SELECT {_DAY} AS day, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors
FROM readings GROUP BY window_start_s
"""
