"""Pages of the late log."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dayclock.operators.ordering import write_in_order
from dayclock.plans import api, pages
from dayclock.sources.tables import PAGE_REQUESTS, REQUESTS, SERIES_CELLS
from tests.oracle import assert_same_rows, run_sql

TS = dt.datetime(2022, 3, 16)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_pages_equal_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(pages.late_series_api_pages(spark, data_dir), run_sql(data_dir, pages.LATE_SERIES_API_PAGES_SQL), ["request_id"]) > 0


def test_pages_join_to_the_whole_log(spark, tmp_path):
    """A made-up log of 1,000 rows with odd texts, in pages of any size; then one cell is missing."""
    data_dir = str(tmp_path)
    cells = [("late_events", f"cf:{1647388800 + i * 7}", q, v, TS) for i in range(1000)
             for q, v in (("cf:sensor", f'sensor_{i} "é"\n'), ("cf:value", str(i / 4)))]
    spark.createDataFrame(cells, SERIES_CELLS).repartition(5).write.parquet(f"{data_dir}/series_cells.parquet")
    spark.createDataFrame([(1, TS, "/lateEvents", None, None, None)], REQUESTS).write.parquet(f"{data_dir}/series_requests.parquet")
    cuts = [0, 1, 300, 300, 812, 1000, 1100]
    asked = [(i, a, b - a) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))] + [(90, -5, 2), (91, 999, 2**63 - 1), (92, 5, -1), (93, 0, 2**63 - 1)]
    spark.createDataFrame(asked, PAGE_REQUESTS).write.parquet(f"{data_dir}/late_page_requests.parquet")
    body = {r.request_id: r.body for r in pages.late_series_api_pages(spark, data_dir).collect()}
    whole = api.series_api(spark, data_dir).first().body
    assert "[" + ",".join(body[i][1:-1] for i in range(6) if body[i] != "[]") + "]" == whole == body[93]
    assert (len(json.loads(body[90])), len(json.loads(body[91])), body[92]) == (2, 1, "[]")
    spark.createDataFrame(cells[1:], SERIES_CELLS).write.mode("overwrite").parquet(f"{data_dir}/series_cells.parquet")
    body = {r.request_id: r.body for r in pages.late_series_api_pages(spark, data_dir).collect()}
    assert body[0] == body[93] == "[{}]" and len(json.loads(body[1])) == 299


def test_places_have_no_gaps(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"), F.lit("a").alias("y"))
    found = write_in_order(spark, rows, ["y", "x"], str(tmp_path / "t")).collect()
    assert sorted((r.place, r.x) for r in found) == [(i, i) for i in range(5000)]
    assert write_in_order(spark, rows.limit(0), ["x"], str(tmp_path / "none")).count() == 0
