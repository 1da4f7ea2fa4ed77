"""Finding causes: what made readings late, which sensors drift, where consumers lag."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.functions.timeparts import DAY_S, day_number, utc_day_of, whole_seconds, window_end_s
from dayclock.operators.parse import readings_of
from dayclock.operators.windows import mark_lateness
from dayclock.plans.daily import WINDOW_SUMMARY_SQL, window_summary
from dayclock.plans.feeds import distinct_deliveries
from dayclock.plans.readings import classified_readings_sql
from dayclock.sources import tables

# Offsets, as a power of two, and seconds that one task orders at a time.
STRETCH_BITS = 16
HOUR_S = 3600


def late_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings that closed a day for the whole fleet and made others late.

    One row per such reading: how far its clock ran ahead of the broker's (``ahead_s``), the
    readings it made late, those of them that the broker got before their day was over
    (``n_avoidable``: only a clock running ahead made them late) and the sensors that sent
    those. A reading that closes several days has one row for all.
    """
    readings = mark_lateness(spark, readings_of(tables.messages(spark, data_dir), "broker_ts"))
    in_time = whole_seconds(F.col("broker_ts")) < window_end_s(F.col("epoch_s"), DAY_S)
    late = readings.where("is_late").groupBy(F.col("closing_seq").alias("seq")).agg(
        F.count("*").alias("n_late"), F.count(F.when(in_time, 1)).alias("n_avoidable"),
        F.countDistinct(F.when(in_time, F.col("sensor_id"))).alias("n_sensors"))
    ahead = F.try_subtract("epoch_s", whole_seconds(F.col("broker_ts")))
    return readings.select("seq", "sensor_id", "epoch_s", ahead.alias("ahead_s")).join(late, "seq")


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sensor's daily mean moves away from those of the other sensors at its site.

    A day's offset is the distance to the median of the others. ``drift_per_day`` is the
    slope of a line through the offsets: about 0 for a sensor that is off by a constant.
    """
    roster = tables.roster(spark, data_dir).where("sensor_id is not null and site is not null").select("sensor_id", "site")
    finite = F.abs("avg_value") < float("inf")  # false for NaN too, which is above all numbers
    means = window_summary(spark, data_dir).where(finite).join(roster, "sensor_id").select(
        "sensor_id", "site", day_number(F.unix_seconds("window_start")).alias("day_no"), F.col("avg_value").alias("mean"))
    group = Window.partitionBy("site", "day_no")
    ranked = means.withColumns({"rank": F.row_number().over(group.orderBy("mean", "sensor_id")) - 1,
                                "others": F.count("*").over(group) - 1}).where("others > 0")

    def other(place: Column) -> Column:
        """The mean at a place among the others: leaving one out moves those above it down."""
        at = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("mean"))).over(group)
        return F.when(F.col("rank") > place, at(place)).otherwise(at(place + 1))

    lower, upper = F.floor((F.col("others") - 1) / 2), F.floor(F.col("others") / 2)
    offsets = ranked.select("sensor_id", "site", "day_no", (F.col("mean") - (other(lower) + other(upper)) / 2).alias("offset"))
    return offsets.groupBy("sensor_id", "site").agg(
        F.count("*").alias("n_days"), F.avg("offset").alias("mean_offset"),
        F.regr_slope("offset", F.col("day_no").cast("double")).alias("drift_per_day"))


def _so_far(events: DataFrame, stretch: Column, order: list[Column], totals: dict[str, Callable], down: bool = False,
            by: Sequence[str] = ("topic",)) -> DataFrame:
    """Add running aggregates over each topic's events in ``order``, equal ones included.

    ``totals`` gives for a column the aggregate function. Tasks order one stretch of a topic
    (or of another group, named by the columns ``by``) each; what came before it is taken
    from a table with one row per stretch.
    """
    events = events.withColumn("stretch", stretch)
    turn = F.desc("stretch") if down else F.asc("stretch")
    before = Window.partitionBy(*by).orderBy(turn).rowsBetween(Window.unboundedPreceding, -1)
    sums = events.groupBy(*by, "stretch").agg(*[f(c).alias(c) for c, f in totals.items()]).select(
        *by, "stretch", *[f(c).over(before).alias(f"{c}_before") for c, f in totals.items()])
    inside = Window.partitionBy(*by, "stretch").orderBy(*order)
    events = events.withColumns({f"{c}_inside": f(c).over(inside) for c, f in totals.items()}).join(sums, [*by, "stretch"])
    join = lambda c, f: (F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_inside", F.lit(0)) if f is F.sum
                         else F.least(f"{c}_before", f"{c}_inside"))
    return events.withColumns({f"{c}_so_far": join(c, f) for c, f in totals.items()})


def _read_early(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Per commit_id: how many of ``messages`` its position had passed before they were published.

    Both have a topic, a time and a ``place``: the number of the topic's messages from there
    to the last. A message was passed if its place is the larger one, so if it has a 1 in the
    highest binary digit where the two differ. Each row joins one group per digit, named by
    the digits above. Running counts over time in these groups replace comparing every pair.
    """
    def grouped(rows: DataFrame, digits: str, *columns: str) -> DataFrame:
        found = rows.withColumn("digit", F.explode(F.expr(f"filter(sequence(0, 62), d -> {digits})")))
        return found.select("topic", "digit", F.expr("shiftright(place, digit + 1)").alias("above"), "ts", *columns)

    ones = grouped(messages, "shiftright(place, d) % 2 = 1", "one")
    zeros = grouped(positions, "shiftright(n_messages, d) > 0 and shiftright(place, d) % 2 = 0", "commit_id")
    # From the latest down, a position comes before a message of its own time, which was not published after it.
    counted = _so_far(ones.unionByName(zeros, allowMissingColumns=True), F.floor(whole_seconds(F.col("ts")) / HOUR_S),
                      [F.desc("ts"), F.asc_nulls_first("one")], {"one": F.sum}, down=True, by=["topic", "digit", "above"])
    return counted.where("commit_id is not null").groupBy("commit_id").agg(F.sum("one_so_far").alias("n_early"))


def feed_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group, topic and UTC day: how many published messages its positions left
    waiting, and how long the oldest of them had waited.

    Messages waiting at a position are those published until then, less those read. Both
    numbers come from running counts, so the work does not grow with the lag.
    """
    messages = distinct_deliveries(tables.result_lines(spark, data_dir)).select(
        "topic", F.col("feed_offset").alias("at"), F.col("produced_ts").alias("ts"), F.lit(1).alias("one"),
        F.col("produced_ts").alias("produced"))
    commits = tables.read_table(spark, data_dir, "consumer_commits").where("topic is not null").select(
        "topic", F.coalesce("next_offset", F.lit(-(2**63))).alias("at"), F.col("committed_ts").alias("ts"), "commit_id",
        F.col("committed_ts").alias("committed"))
    events = messages.unionByName(commits, allowMissingColumns=True)
    published = _so_far(events, F.floor(whole_seconds(F.col("ts")) / HOUR_S), [F.col("ts")], {"one": F.sum}).where(
        "commit_id is not null").select("commit_id", F.col("one_so_far").alias("n_published"))
    # From the last offset down, a message comes before a position at its own offset, as it is still to be read.
    down = _so_far(events, F.shiftright("at", STRETCH_BITS), [F.desc("at"), F.desc_nulls_last("one")],
                   {"one": F.sum, "produced": F.min, "committed": F.min}, down=True)
    total = messages.groupBy("topic").agg(F.count("*").alias("n_messages"))
    positions = down.where("commit_id is not null").join(total, "topic", "left").select(
        "commit_id", "topic", "ts", F.col("one_so_far").alias("place"), F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        F.col("produced_so_far").alias("oldest"))
    # Messages read before they were published, by clocks that disagree: they were taken off, but never counted.
    ahead = down.where("one = 1 and produced > committed_so_far").select("topic", "ts", "one", F.col("one_so_far").alias("place"))
    early = _read_early(ahead, positions)
    lag = F.col("n_published") - (F.col("n_messages") - F.col("place")) + F.coalesce("n_early", F.lit(0))
    waited = F.floor((F.unix_micros("ts") - F.unix_micros("oldest")) / 1_000_000)
    lags = positions.join(published, "commit_id").join(early, "commit_id", "left").select(
        "commit_id", lag.alias("lag"), F.when(lag > 0, waited).otherwise(0).alias("wait_s"))
    return tables.read_table(spark, data_dir, "consumer_commits").join(lags, "commit_id").groupBy(
        "group_id", "topic", utc_day_of(F.col("committed_ts")).alias("day")).agg(
        F.count("*").alias("n_commits"), F.max("lag").alias("max_lag"), F.max("wait_s").alias("max_wait_s"),
        F.max(F.struct("committed_ts", "commit_id", "lag"))["lag"].alias("last_lag"))


# Reference SQL (DuckDB).
LATE_CAUSES_SQL = classified_readings_sql() + """
, closings AS (
  SELECT window_end_s, (SELECT min(seq) FROM readings r WHERE r.epoch_s >= w.window_end_s) AS seq
  FROM (SELECT DISTINCT window_end_s FROM readings WHERE is_late) w
), late AS (
  SELECT c.seq, r.sensor_id, epoch(r.broker_ts) < r.window_end_s AS avoidable
  FROM readings r JOIN closings c USING (window_end_s) WHERE r.is_late
)
SELECT r.seq, r.sensor_id, r.epoch_s, r.epoch_s - CAST(floor(epoch_us(r.broker_ts) / 1000000) AS BIGINT) AS ahead_s,
       l.n_late, l.n_avoidable, l.n_sensors
FROM readings r JOIN (SELECT seq, count(*) AS n_late, count(*) FILTER (avoidable) AS n_avoidable,
                             count(DISTINCT sensor_id) FILTER (avoidable) AS n_sensors FROM late GROUP BY seq) l USING (seq)
"""
SENSOR_DRIFT_SQL = f"""
WITH means AS (
  SELECT s.sensor_id, r.site, epoch(s.window_start) / 86400 AS day_no, s.avg_value AS mean
  FROM ({WINDOW_SUMMARY_SQL}) s JOIN sensor_roster r USING (sensor_id) WHERE r.site IS NOT NULL AND isfinite(s.avg_value)
), offsets AS (
  SELECT a.sensor_id, a.site, a.day_no, any_value(a.mean) - median(b.mean) AS off
  FROM means a JOIN means b ON a.site = b.site AND a.day_no = b.day_no AND a.sensor_id <> b.sensor_id GROUP BY ALL
)
SELECT sensor_id, site, count(*) AS n_days, avg(off) AS mean_offset,
       CASE WHEN count(*) > 1 THEN regr_slope(off, day_no) END AS drift_per_day
FROM offsets GROUP BY sensor_id, site
"""
FEED_LAG_DAILY_SQL = """
WITH messages AS (SELECT topic, feed_offset, any_value(produced_ts) AS produced_ts FROM result_lines GROUP BY ALL),
lags AS (
  SELECT c.commit_id, any_value(c.group_id) AS group_id, any_value(c.topic) AS topic, any_value(c.committed_ts) AS done_ts,
         count(m.topic) AS lag,
         coalesce((epoch_us(any_value(c.committed_ts)) - epoch_us(min(m.produced_ts))) // 1000000, 0) AS wait_s
  FROM consumer_commits c LEFT JOIN messages m
    ON m.topic = c.topic AND m.produced_ts <= c.committed_ts AND (c.next_offset IS NULL OR m.feed_offset >= c.next_offset)
  GROUP BY c.commit_id
)
SELECT group_id, topic, CAST(done_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_commits, max(lag) AS max_lag,
       max(wait_s) AS max_wait_s, arg_max(lag, (done_ts, commit_id)) AS last_lag
FROM lags GROUP BY ALL
"""
