"""Kafka transport for the message stream and the result feeds.

Kafka records map onto the declared schemas: the record offset is the
arrival order (``seq`` for messages, ``feed_offset`` for feeds), the record
timestamp is the broker time and the value, read as UTF-8, is the line. Offsets are
ordered within a partition only; ``ContinuousWindowJob`` takes the topic's ``partitions``
and keeps a clock for each. With ``publish=partial(publish_feeds_to_kafka,
bootstrap_servers=...)`` it sends its results to the topics max, min, sum, avg and late.

Requires the ``spark-sql-kafka`` package on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def message_stream_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Raw readings from ``topic`` as (partition_no, seq, broker_ts, line), from the earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    records = reader.load()
    return records.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("line"),
    )


def feed_stream_from_kafka(spark: SparkSession, bootstrap_servers: str,
                           topics: tuple[str, ...] = ("max", "min", "sum", "avg", "late")) -> DataFrame:
    """Result feeds as (feed_offset, topic, produced_ts, line), from the earliest offset."""
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", ",".join(topics))
               .option("startingOffsets", "earliest")
               .load())
    return records.select(
        F.col("offset").alias("feed_offset"),
        F.col("topic"),
        F.col("timestamp").alias("produced_ts"),
        F.col("value").cast("string").alias("line"),
    )


def publish_feeds_to_kafka(feeds: DataFrame, bootstrap_servers: str) -> None:
    """Send feed rows (``topic``, ``line``) to the topic each row names."""
    (feeds.select("topic", F.col("line").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
