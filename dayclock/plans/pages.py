"""The stored late log, answered page by page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.functions.text import json_object
from dayclock.functions.timeparts import utc_text
from dayclock.operators.cells import STORE_SQL, late_log
from dayclock.operators.ordering import write_in_order
from dayclock.sources import tables
from dayclock.storage import run_folder

# Rows of the log that requests look up together.
STRETCH = 256


def numbered_late_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The late log in time order with the place of each row, its JSON object and whether
    it lacks a cell: place, json, gap. Written to ``out_dir``."""
    rows = late_log(tables.series_cells(spark, data_dir))
    row = json_object(("sensor-id", F.col("sensor_id")), ("time", utc_text(F.col("epoch_s"))), ("value", F.col("value")))
    gap = F.col("sensor_id").isNull() | F.col("value").isNull()
    return write_in_order(spark, rows.select("epoch_s", "row_key", row.alias("json"), gap.alias("gap")),
                          ["epoch_s", "row_key"], out_dir).select("place", "json", "gap")


def late_series_api_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The JSON body of every request for a page of the late log: request_id, body.

    A page is an array of up to ``row_limit`` rows after the first ``row_offset``, ``[]``
    past the end, and ``[{}]`` if one of its rows lacks a cell. Each different page is built
    once, from its own rows only; no task holds more of the log than the pages it builds.
    """
    log = numbered_late_log(spark, data_dir, out_dir or run_folder(spark, "late_series_api_pages"))
    least = lambda name: F.greatest(F.col(name), F.lit(0).cast("bigint"))
    requests = tables.read_table(spark, data_dir, "late_page_requests").select(
        "request_id", least("row_offset").alias("first"), least("row_limit").alias("n"))
    size = F.broadcast(log.agg(F.count("*").alias("size")))  # one row
    end = F.least("size", F.coalesce(F.try_add("first", "n"), "size"))
    pages = requests.select("first", "n").distinct().crossJoin(size).withColumn("end", end).where(F.col("first") < F.col("end"))
    stretch = lambda place: F.floor(place / STRETCH)
    parts = pages.withColumn("stretch", F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("end") - 1))))
    found = parts.join(log.withColumn("stretch", stretch(F.col("place"))), "stretch").where(
        (F.col("place") >= F.col("first")) & (F.col("place") < F.col("end")))
    bodies = found.groupBy("first", "n").agg(F.sort_array(F.collect_list(F.struct("place", "json"))).alias("rows"),
                                             F.max("gap").alias("gap"))
    body: Column = F.when(F.col("gap"), "[{}]").otherwise(F.concat(F.lit("["), F.array_join("rows.json", ","), F.lit("]")))
    return requests.join(bodies.select("first", "n", body.alias("body")), ["first", "n"], "left").select(
        "request_id", F.coalesce("body", F.lit("[]")).alias("body"))


# Reference SQL (DuckDB); escapes only what stands in the late log's plain texts.
LATE_SERIES_API_PAGES_SQL = STORE_SQL + """
, log AS (
  SELECT row_number() OVER (ORDER BY epoch_s, row_key) - 1 AS place, sensor_id IS NULL OR value IS NULL AS gap,
         '{"sensor-id":' || coalesce(to_json(sensor_id)::VARCHAR, 'null') || ',"time":"' ||
         strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%d %H:%M:%S') || '","value":' ||
         coalesce(to_json(value)::VARCHAR, 'null') || '}' AS json
  FROM late_log
)
SELECT request_id, CASE WHEN bool_or(gap) THEN '[{}]' ELSE '[' || coalesce(string_agg(json, ',' ORDER BY place), '') || ']' END AS body
FROM late_page_requests LEFT JOIN log ON place >= greatest(row_offset, 0) AND place < greatest(row_offset, 0) + greatest(row_limit, 0)
GROUP BY request_id
"""
