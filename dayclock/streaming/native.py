"""Daily statistics from Spark's own event-time watermark.

For users who need no late log: ``withWatermark(event_time, "0 seconds")``
with tumbling windows in append mode. Spark advances its watermark between
micro-batches, so which out-of-order readings count depends on batching;
on in-order input it agrees with the exact job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.operators.aggregates import SUMMARY_COLUMNS, finish_states, high_key, low_key
from dayclock.operators.parse import parse_messages, valid_readings
from dayclock.streaming.continuous import message_stream
from dayclock.streaming.runs import run_until_caught_up


def native_daily_stream(messages: DataFrame, delay: str = "0 seconds", size: str = "1 day") -> DataFrame:
    """Streaming window statistics closed by the engine's watermark."""
    readings = valid_readings(parse_messages(messages)).where(F.col("event_time").isNotNull())
    windows = (readings.withWatermark("event_time", delay)
               .groupBy("sensor_id", F.window("event_time", size).alias("w"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum"),
                    F.min(low_key()).alias("lo"), F.max(high_key()).alias("hi")))
    return windows.select("sensor_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *finish_states()).select(*SUMMARY_COLUMNS)


def run_native(spark: SparkSession, source_path: str, out_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the native-watermark job over ``source_path`` and return its output."""
    query = (native_daily_stream(message_stream(spark, source_path, max_files_per_trigger))
             .writeStream.outputMode("append").format("parquet")
             .option("path", f"{out_dir}/data").option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(f"{out_dir}/data").select(*SUMMARY_COLUMNS)
