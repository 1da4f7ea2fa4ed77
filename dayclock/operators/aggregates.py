"""Window statistics with partial states that merge.

A window's state is ``(n, sum, lo, hi)`` where ``lo`` and ``hi`` are structs
``(value, seq-order, epoch_s)``: struct ordering compares the value first
(NaN above every number) and then the arrival order, so the earliest arrival
wins ties. States of any split of the input merge with ``sum``/``min``/``max``
into the same result, which is what lets batches and streams agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclock.functions.timeparts import instant

SUMMARY_COLUMNS = [
    "sensor_id", "window_start", "window_end", "n", "min_value", "min_epoch_s",
    "max_value", "max_epoch_s", "sum_value", "avg_value",
]


def low_key(order: Sequence[str] = ()) -> Column:
    """Ordering key for the lowest reading: value, then earliest arrival. Arrivals follow
    ``seq``, or the whole numbers in the columns ``order``."""
    arrival = F.array(*order) if order else F.col("seq")
    return F.struct(F.col("value").alias("v"), arrival.alias("o"), F.col("epoch_s").alias("t"))


def high_key(order: Sequence[str] = ()) -> Column:
    """Ordering key for the highest reading: value, then earliest arrival."""
    arrival = F.array(*[-F.col(c) for c in order]) if order else -F.col("seq")
    return F.struct(F.col("value").alias("v"), arrival.alias("o"), F.col("epoch_s").alias("t"))


def partial_states(readings: DataFrame, keys: list[str], extra: Sequence[Column] = (),
                   order: Sequence[str] = ()) -> DataFrame:
    """One partial state per group of ``keys``: n, sum, lo, hi (and ``extra``
    aggregates computed in the same pass)."""
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("sum"),
        F.min(low_key(order)).alias("lo"),
        F.max(high_key(order)).alias("hi"),
        *extra,
    )


def merge_states(states: DataFrame, keys: list[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Merge partial states of the same group (and compute ``extra`` aggregates)."""
    return states.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("sum").alias("sum"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        *extra,
    )


def finish_states() -> list[Column]:
    """Final columns of a (merged) state."""
    return [
        F.col("n").cast("bigint").alias("n"),
        F.col("lo.v").alias("min_value"),
        F.col("lo.t").alias("min_epoch_s"),
        F.col("hi.v").alias("max_value"),
        F.col("hi.t").alias("max_epoch_s"),
        F.col("sum").alias("sum_value"),
        (F.col("sum") / F.col("n")).alias("avg_value"),
    ]


def with_window_times(df: DataFrame, size_s: int) -> DataFrame:
    """Add window_end_s and the window_start/window_end timestamps from window_start_s."""
    return (
        df.withColumn("window_end_s", F.try_add(F.col("window_start_s"), F.lit(size_s).cast("bigint")))
        .withColumn("window_start", instant(F.col("window_start_s")))
        .withColumn("window_end", instant(F.col("window_end_s")))
    )


def summarise(readings: DataFrame, size_s: int, extra: list[Column] = ()) -> DataFrame:
    """Statistics per sensor and window over ``readings`` in one pass.

    ``readings`` need sensor_id, window_start_s, seq, epoch_s and value. The
    aggregation has a map-side partial stage, so a hot sensor sends one
    state per task and window through the shuffle, not its readings.
    """
    states = partial_states(readings, ["sensor_id", "window_start_s"], list(extra))
    names = [c for c in states.columns if c not in ("sensor_id", "window_start_s", "n", "sum", "lo", "hi")]
    finished = states.select("sensor_id", "window_start_s", *finish_states(), *names)
    return with_window_times(finished, size_s)
