"""The live chain against the batch queries, however the stream is cut."""

from __future__ import annotations

import datetime as dt

import pytest
from dayclock.operators.upsert import METRIC_KEY
from dayclock.streaming.loaders import METRICS_TABLE, PartitionedUpsert


def rows(df):
    return sorted((r.sensor_id, r.metric, r.epoch_s, pytest.approx(r.value, nan_ok=True)) for r in df.collect())


def test_merging_reads_only_touched_partitions(spark, tmp_path, capsys):
    rows = lambda day, offset: spark.createDataFrame([("sensor_1", day * 86400, 1.0, 1, offset, "max", day)], METRICS_TABLE)
    table = PartitionedUpsert(spark, str(tmp_path / "t"), str(tmp_path / "s"), METRICS_TABLE, METRIC_KEY, ["metric", "day_no"])
    for batch, day in enumerate([1, 2, 3, 2]):
        table.merge(rows(day, batch), batch)
    assert sorted((r.epoch_s // 86400, r.feed_offset) for r in table.read().collect()) == [(1, 0), (2, 3), (3, 2)]
    table.touched(rows(2, 9)).explain()
    assert "dynamicpruning" in capsys.readouterr().out
    table.merge(rows(5, 4).limit(0), 4)
    assert table.read().count() == 3
