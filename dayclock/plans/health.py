"""Fleet health: daily profiles, coverage of reading intervals, the price of a
watermark delay, and how fresh the series API's answers were."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.functions.numbers import number_text
from dayclock.functions.timeparts import DAY_S, date_of, day_number, instant, time_text, utc_day, utc_day_of, whole_seconds
from dayclock.operators.cells import LATE_TABLE, STORE_SQL, row_seconds
from dayclock.operators.parse import parse_messages, readings_of
from dayclock.operators.windows import assign_windows
from dayclock.plans.api import resolve_path
from dayclock.plans.readings import classified_readings, classified_readings_sql, with_clock
from dayclock.sources import tables

DELAYS = (0, 600, 3600, 21600, 86400)


def delay_tradeoff(spark: SparkSession, data_dir: str, delays: Sequence[int] = DELAYS) -> DataFrame:
    """For each watermark delay: readings still too late (count and share), windows that
    lack some of their readings, and windows that lose all of them."""
    messages = tables.messages(spark, data_dir)
    judged = assign_windows(with_clock(spark, messages, readings_of(messages)))
    # How far the clock had passed the window's end tells for every delay at once. Beyond
    # 64 bits only the sign matters; the first reading has no clock and is never late.
    passed = F.coalesce(F.try_subtract("clock_s", "window_end_s"),
                        F.when((F.col("clock_s") > 0) & (F.col("window_end_s") < 0), F.lit(2**63 - 1)), F.lit(-(2**63)))
    judged = judged.withColumns({f"late_{i}": passed >= delay for i, delay in enumerate(delays)})
    late = [F.sum(F.col(f"late_{i}").cast("bigint")).alias(f"late_{i}") for i in range(len(delays))]
    windows = judged.groupBy("sensor_id", day_number(F.col("epoch_s")).alias("day_no")).agg(F.count("*").alias("n"), *late)
    rows = []
    for i, delay in enumerate(delays):
        n_late = F.coalesce(F.sum(f"late_{i}"), F.lit(0))
        rows.append(F.struct(
            F.lit(delay).cast("bigint").alias("delay_s"), n_late.alias("n_late"),
            (n_late / F.sum("n")).alias("late_share"),
            F.count(F.when((F.col(f"late_{i}") > 0) & (F.col(f"late_{i}") < F.col("n")), 1)).alias("n_windows_short"),
            F.count(F.when(F.col(f"late_{i}") == F.col("n"), 1)).alias("n_windows_lost")))
    return windows.agg(F.array(*rows).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")


def sensor_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: messages, mean and spread of the readings that count, and
    the shares of late and rejected messages.

    A rejected message belongs to the id it begins with, if that sensor is registered or
    has a valid reading; otherwise its sensor is null. Both kinds are counted before they
    meet, so only one row per sensor and day is joined.
    """
    value = F.when(~F.col("is_late"), F.col("value"))
    valid = classified_readings(spark, data_dir).groupBy("sensor_id", utc_day(F.col("epoch_s")).alias("day")).agg(
        F.count("*").alias("n_messages"), F.count(value).alias("n_on_time"), F.avg(value).alias("mean_value"),
        F.stddev_pop(value).alias("stddev_value"), F.lit(0).cast("bigint").alias("n_rejected"))
    messages = tables.messages(spark, data_dir)
    written = F.when(F.col("line").contains("|"), F.substring_index("line", "|", 1))
    rejected = parse_messages(messages).where("error is not null").groupBy(
        written.alias("written"), utc_day_of(F.col("broker_ts")).alias("day")).agg(F.count("*").alias("n"))
    known = readings_of(messages).select("sensor_id").union(tables.roster(spark, data_dir).select("sensor_id")).distinct()
    nothing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    rejected = rejected.join(known, F.col("written") == F.col("sensor_id"), "left").groupBy("sensor_id", "day").agg(
        F.sum("n").alias("n_messages")).select(
        "sensor_id", "day", "n_messages", F.lit(0).cast("bigint").alias("n_on_time"), nothing("double", "mean_value"),
        nothing("double", "stddev_value"), F.col("n_messages").alias("n_rejected"))
    both = valid.unionByName(rejected).groupBy("sensor_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("n_messages", "n_on_time", "n_rejected")],
        *[F.max(c).alias(c) for c in ("mean_value", "stddev_value")])  # one of the two rows has them
    n_late = F.col("n_messages") - F.col("n_on_time") - F.col("n_rejected")
    return both.select("sensor_id", "day", "n_messages", "n_on_time", "mean_value", "stddev_value",
                       (n_late / F.col("n_messages")).alias("late_share"),
                       (F.col("n_rejected") / F.col("n_messages")).alias("rejected_share"))


def interval_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered sensor and day in service: its nominal reading intervals and those
    in which a reading was taken, late ones included.

    Days are those on which any registered sensor reported. Readings whose second is too
    far away for an event time count on none.
    """
    roster = tables.roster(spark, data_dir).where("sensor_id is not null")
    readings = readings_of(tables.messages(spark, data_dir)).where("event_time is not null").select(
        "sensor_id", day_number(F.col("epoch_s")).alias("day_no"), F.pmod("epoch_s", F.lit(DAY_S)).alias("second"))
    taken = readings.join(roster.select("sensor_id", "interval_s"), "sensor_id").select(
        "sensor_id", "day_no", F.when(F.col("interval_s") > 0, F.floor(F.col("second") / F.col("interval_s"))).alias("slot"))
    covered = taken.groupBy("sensor_id", "day_no").agg(F.countDistinct("slot").alias("n_covered"))
    days = covered.agg(F.collect_set("day_no").alias("days"))  # one row
    begin, end = (instant((F.col("day_no") + i) * DAY_S) for i in (0, 1))
    served = (roster.where("interval_s > 0").join(F.broadcast(days)).withColumn("day_no", F.explode("days"))
              .where((F.coalesce(F.col("installed_ts") <= begin, F.lit(True)))
                     & (F.coalesce(F.col("retired_ts") >= end, F.lit(True)))))
    n_intervals = F.ceil(F.lit(DAY_S) / F.col("interval_s"))
    n_covered = F.coalesce("n_covered", F.lit(0))
    return served.join(covered, ["sensor_id", "day_no"], "left").select(
        "sensor_id", date_of(F.col("day_no")).alias("day"), n_intervals.alias("n_intervals"), n_covered.alias("n_covered"),
        (n_covered / n_intervals).alias("covered_share"))


def request_freshness(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """The newest point that each API request could see, and whether the displayed time
    range held it. ``newest_time`` is written in time zone ``tz``.

    Points count from the moment they were written. Requests meet the cells of their
    table day by day; what earlier days had to offer comes as one row per table and day.
    """
    cells = tables.series_cells(spark, data_dir)
    metric = F.regexp_extract("table_name", r"_([a-z]+)_values\z", 1)
    qualifier = F.when(F.col("table_name") == LATE_TABLE, F.lit("cf:value")).otherwise(F.concat(F.lit("cf:"), metric, F.lit("_val")))
    point = F.struct(row_seconds(F.col("row_key")).alias("epoch_s"), "cell_ts", "cell_value")
    points = cells.where(F.col("qualifier") == qualifier).select("table_name", F.col("cell_ts").alias("ts"), point.alias("point"))
    requests = tables.requests(spark, data_dir).select(
        "request_id", "request_ts", "range_from", "range_to", *resolve_path(F.col("path"))).where("metric is not null")
    events = points.where("point.epoch_s is not null").unionByName(requests.withColumn("ts", F.col("request_ts")),
                                                                   allowMissingColumns=True)
    events = events.withColumn("day_no", day_number(whole_seconds(F.col("ts"))))
    earlier = Window.partitionBy("table_name").orderBy("day_no").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("table_name", "day_no").agg(F.max("point").alias("day_point")).select(
        "table_name", "day_no", F.max("day_point").over(earlier).alias("carried"))
    so_far = F.max("point").over(Window.partitionBy("table_name", "day_no").orderBy("ts"))  # equal times included
    seen = events.withColumn("so_far", so_far).where("request_id is not null").join(carried, ["table_name", "day_no"])
    seen = seen.withColumn("newest", F.greatest("carried", "so_far"))
    newest_s = F.col("newest.epoch_s")
    to = F.coalesce("range_to", "request_ts")
    begin = F.coalesce("range_from", to - F.expr("interval 1 hour"))
    at = instant(newest_s)
    return seen.select(
        "request_id", "sensor_id", "metric", newest_s.alias("newest_epoch_s"), time_text(newest_s, tz).alias("newest_time"),
        number_text(F.col("newest.cell_value")).alias("newest_value"),
        (whole_seconds(F.col("request_ts")) - newest_s).alias("age_s"),
        F.coalesce((at >= begin) & (at <= to), F.lit(False)).alias("in_range"))


# Reference SQL (DuckDB) with the parameters at their defaults.
DELAY_TRADEOFF_SQL = classified_readings_sql() + """
, d AS (SELECT unnest([0, 600, 3600, 21600, 86400])::BIGINT AS delay_s),
w AS (SELECT delay_s, sensor_id, window_start_s, count(*) AS n,
             count(*) FILTER (coalesce(window_end_s + delay_s <= clock_s, false)) AS l
      FROM readings, d GROUP BY ALL)
SELECT delay_s, sum(l)::BIGINT AS n_late, sum(l) / sum(n) AS late_share,
       count(*) FILTER (l > 0 AND l < n) AS n_windows_short, count(*) FILTER (l = n) AS n_windows_lost
FROM w GROUP BY delay_s
"""
SENSOR_DAILY_PROFILE_SQL = classified_readings_sql() + """
, known AS (SELECT sensor_id FROM readings UNION SELECT sensor_id FROM sensor_roster),
m AS (
  SELECT sensor_id, DATE '1970-01-01' + CAST(floor(epoch_s / 86400) AS INTEGER) AS day,
         CASE WHEN NOT is_late THEN value END AS v, is_late::INT AS late, 0 AS bad FROM readings
  UNION ALL
  SELECT k.sensor_id, CAST(broker_ts AS DATE), NULL, 0, 1 FROM parsed p
  LEFT JOIN known k ON contains(line, '|') AND string_split(line, '|')[1] = k.sensor_id WHERE error IS NOT NULL)
SELECT sensor_id, day, count(*) AS n_messages, count(v) AS n_on_time, avg(v) AS mean_value,
       CASE WHEN bool_and(isfinite(v)) THEN stddev_pop(CASE WHEN isfinite(v) THEN v END)
            WHEN count(v) > 0 THEN 'NaN'::DOUBLE END AS stddev_value,
       sum(late) / count(*) AS late_share, sum(bad) / count(*) AS rejected_share
FROM m GROUP BY sensor_id, day
"""
INTERVAL_COVERAGE_DAILY_SQL = classified_readings_sql() + """
, taken AS (SELECT DISTINCT r.sensor_id, window_start_s, (epoch_s - window_start_s) // interval_s AS slot
            FROM readings r JOIN sensor_roster s USING (sensor_id)),
days AS (SELECT DISTINCT window_start_s FROM taken)
SELECT s.sensor_id, DATE '1970-01-01' + CAST(floor(d.window_start_s / 86400) AS INTEGER) AS day,
       CAST(ceil(86400 / interval_s) AS BIGINT) AS n_intervals, count(slot) AS n_covered,
       count(slot) / ceil(86400 / interval_s) AS covered_share
FROM sensor_roster s CROSS JOIN days d LEFT JOIN taken t ON t.sensor_id = s.sensor_id AND t.window_start_s = d.window_start_s
WHERE interval_s > 0 AND coalesce(epoch(installed_ts) <= d.window_start_s, true)
  AND coalesce(epoch(retired_ts) >= d.window_start_s + 86400, true)
GROUP BY s.sensor_id, d.window_start_s, interval_s
"""
