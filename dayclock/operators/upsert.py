"""Last-write-wins loading of result feeds into stored tables.

Every stored row carries its write order ``(src, feed_offset)``: ``src`` is
0 for rows that came from the store export and 1 for feed rows, and feed
rows apply in ``feed_offset`` order. Merging keeps, per key, the row with
the greatest write order, so merges are order-independent and idempotent:
loading the same feed again, or a batch twice after a restart, changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclock.functions.numbers import number_text
from dayclock.functions.timeparts import day_number
from dayclock.operators.cells import METRICS, late_log, metric_cells
from dayclock.operators.parse import parse_result_lines

METRIC_KEY = ["sensor_id", "metric", "epoch_s"]
METRIC_ROW = ["sensor_id", "metric", "epoch_s", "value", "day_no", "src", "feed_offset"]
LATE_ROW = ["epoch_s", "sensor_id", "value", "day_no", "src", "feed_offset"]


def store_metric_rows(current_cells: DataFrame) -> DataFrame:
    """Stored metric points as writes of order (0, null)."""
    return metric_cells(current_cells).select(
        "sensor_id", "metric", "epoch_s", "value", day_number(F.col("epoch_s")).alias("day_no"),
        F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("feed_offset"))


def store_late_rows(current_cells: DataFrame) -> DataFrame:
    """Stored late-log rows as writes of order (0, null)."""
    return late_log(current_cells).select(
        "epoch_s", "sensor_id", number_text(F.col("value")).alias("value"),
        day_number(F.col("epoch_s")).alias("day_no"),
        F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("feed_offset"))


def feed_rows(lines: DataFrame) -> DataFrame:
    """Distinct deliveries of feed lines, parsed (error null when accepted)."""
    return parse_result_lines(lines.dropDuplicates(["topic", "feed_offset"]))


def metric_writes(parsed: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed metric-feed rows into writes and set-aside rows.

    Writes are accepted rows of registered sensors; set-aside rows carry a
    ``reason`` (the parse error, or ``unregistered_sensor``).
    """
    metric = parsed.where(F.col("topic").isin(*METRICS))
    registered = roster.select("sensor_id").distinct().withColumn("registered", F.lit(True))
    flagged = metric.join(registered, "sensor_id", "left")
    reason = F.coalesce(F.col("error"), F.when(F.col("registered").isNull(), F.lit("unregistered_sensor")))
    flagged = flagged.withColumn("reason", reason)
    writes = flagged.where(F.col("reason").isNull()).select(
        "sensor_id", "metric", "epoch_s", "value", day_number(F.col("epoch_s")).alias("day_no"),
        F.lit(1).alias("src"), "feed_offset")
    set_aside = flagged.where(F.col("reason").isNotNull()).select("topic", "feed_offset", "line", "reason")
    return writes, set_aside


def late_writes(parsed: DataFrame) -> DataFrame:
    """Accepted late-feed rows as writes (sensors are not checked)."""
    return parsed.where((F.col("topic") == "late") & F.col("error").isNull()).select(
        "epoch_s", "sensor_id", "value", day_number(F.col("epoch_s")).alias("day_no"),
        F.lit(1).alias("src"), "feed_offset")


def last_write_wins(rows: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the greatest (src, feed_offset).

    An aggregation, so several writes of one key collapse map-side.
    """
    order = F.struct(F.col("src").alias("src"), F.col("feed_offset").alias("feed_offset"),
                     *[F.col(c).alias(c) for c in payload])
    best = rows.groupBy(*key).agg(F.max(order).alias("w"))
    return best.select(*key, *[F.col(f"w.{c}").alias(c) for c in payload],
                       F.col("w.src").alias("src"), F.col("w.feed_offset").alias("feed_offset"))
