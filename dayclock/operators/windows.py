"""Tumbling event-time windows, lateness and closing.

A window closes at its *closing arrival*: the smallest ``seq`` of any reading
whose second lies at or after the window's end. A reading is late exactly when it
arrived after its window's closing arrival. So lateness needs one number per
window, a small table built with a partial aggregation, and readings are neither
sorted nor shuffled to judge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.functions.timeparts import DAY_S, instant, window_end_s, window_no, window_start_s

# Windows whose closing arrivals (two numbers each) may be sent whole to every task.
MAX_SENT_WINDOWS = 200_000


def assign_windows(readings: DataFrame, size_s: int = DAY_S) -> DataFrame:
    """Add ``window_start_s``/``window_end_s`` (seconds) and the matching
    ``window_start``/``window_end`` timestamps of the epoch-aligned, half-open
    window of ``size_s`` seconds holding each reading's ``epoch_s``."""
    return (
        readings.withColumn("window_start_s", window_start_s(F.col("epoch_s"), size_s))
        .withColumn("window_end_s", window_end_s(F.col("epoch_s"), size_s))
        .withColumn("window_start", instant(F.col("window_start_s")))
        .withColumn("window_end", instant(F.col("window_end_s")))
    )


def closing_arrivals(readings: DataFrame, size_s: int = DAY_S, delay_s: int = 0) -> DataFrame:
    """Per window number: ``closing_seq``, null while the window is open.

    With a delay, a window closes only once a reading reaches its end plus
    ``delay_s``: readings count as if they were that much older.
    """
    epoch_s = F.col("epoch_s")
    aged = F.try_subtract(epoch_s, F.lit(int(delay_s)).cast("bigint"))
    firsts = readings.groupBy(window_no(epoch_s, size_s).alias("window_no"), window_no(aged, size_s).alias("reached")).agg(
        F.min("seq").alias("first_seq"))
    # One row per window that has readings or that some reading reaches.
    steps = firsts.select(F.explode(F.array(
        F.struct(F.col("window_no"), F.lit(None).cast("bigint").alias("first_seq")),
        F.struct(F.col("reached").alias("window_no"), F.col("first_seq")))).alias("s")).select("s.*")
    later = Window.orderBy(F.desc("window_no")).rowsBetween(Window.unboundedPreceding, -1)
    return (steps.where("window_no is not null").groupBy("window_no").agg(F.min("first_seq").alias("first_seq"))
            .select("window_no", F.min("first_seq").over(later).alias("closing_seq")))


def mark_lateness(spark: SparkSession, readings: DataFrame, size_s: int = DAY_S, delay_s: int = 0) -> DataFrame:
    """Add ``closing_seq``, ``is_late`` and ``closed`` to valid readings."""
    closings = closing_arrivals(readings, size_s, delay_s)
    few = closings.limit(MAX_SENT_WINDOWS + 1).collect()
    if len(few) <= MAX_SENT_WINDOWS:
        closings = F.broadcast(spark.createDataFrame(few, closings.schema))
    return (readings.withColumn("window_no", window_no(F.col("epoch_s"), size_s)).join(closings, "window_no").drop("window_no")
            .withColumn("is_late", F.coalesce(F.col("closing_seq") < F.col("seq"), F.lit(False)))
            .withColumn("closed", F.col("closing_seq").isNotNull()))


def mark_late(clocked: DataFrame, delay_s: int = 0) -> DataFrame:
    """Add ``is_late`` to readings with a clock: the window had closed when the
    reading arrived, i.e. ``clock_s`` is not null and ``window_end_s + delay_s <= clock_s``."""
    deadline = F.try_add("window_end_s", F.lit(int(delay_s)).cast("bigint"))
    return clocked.withColumn("is_late", F.coalesce(deadline <= F.col("clock_s"), F.lit(False)))
