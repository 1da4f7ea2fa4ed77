"""Declared schemas and batch readers for the sensor-fleet tables.

Schemas are declared, never inferred, so a reader never scans data to learn
its layout and a malformed file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ROSTER = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("interval_s", T.IntegerType()),
    T.StructField("installed_ts", T.TimestampType()),
    T.StructField("retired_ts", T.TimestampType()),
])

RESULT_LINES = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("produced_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SERIES_CELLS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_value", T.StringType()),
    T.StructField("cell_ts", T.TimestampType()),
])

PANELS = T.StructType([
    T.StructField("panel_id", T.LongType()),
    T.StructField("dashboard_uid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("targets", T.ArrayType(T.StringType())),
    T.StructField("range_s", T.LongType()),
    T.StructField("refresh_s", T.IntegerType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("request_ts", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("range_from", T.TimestampType()),
    T.StructField("range_to", T.TimestampType()),
    T.StructField("panel_id", T.LongType()),
])

PARTITION_MESSAGES = T.StructType([
    T.StructField("partition_offset", T.LongType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PAGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("row_offset", T.LongType()),
    T.StructField("row_limit", T.LongType()),
])

COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_ts", T.TimestampType()),
])

SCHEMAS = {
    "sensor_messages": MESSAGES,
    "sensor_roster": ROSTER,
    "result_lines": RESULT_LINES,
    "series_cells": SERIES_CELLS,
    "dashboard_panels": PANELS,
    "series_requests": REQUESTS,
    "partition_messages": PARTITION_MESSAGES,
    "late_page_requests": PAGE_REQUESTS,
    "consumer_commits": COMMITS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the fleet tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_roster")


def result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_lines")


def series_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_cells")


def panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_panels")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_requests")


def stream_path(path: str) -> str:
    """A file-stream source path for a table location.

    The file stream source lists a folder or a glob, not a bare file, so the
    last character becomes a one-character class: the pattern matches the
    table whether it is a single parquet file or a folder of files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
