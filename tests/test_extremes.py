"""Any valid second is survived, however far away, in batch and in streams.

All messages, feed lines and cells here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from dayclock.plans import  fleet, health, quality, store
from dayclock.sources.tables import MESSAGES, RESULT_LINES, ROSTER, SERIES_CELLS
from dayclock.streaming import loaders

DAY = 1647388800  # 2022-03-16 00:00 UTC
TS = dt.datetime(2022, 3, 16)
LINES = [
    f"sensor_1|{DAY}|1.0", f"sensor_2|{DAY + 60}|2.0",
    "sensor_2|-9223372036854775808|8.0",  # the smallest second; opens no future window
    f"sensor_1|{DAY + 90000}|3.0",
    f"sensor_1|{(DAY + 7) * 1000}|4.0",  # a clock in milliseconds closes every earlier day
    f"sensor_2|{DAY + 90001}|5.0",  # late from then on
    "sensor_1|9223372036854775807|6.0",
]


@pytest.fixture()
def far(spark, tmp_path):
    rows = [(i, TS, line) for i, line in enumerate(LINES)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    roster = [("sensor_1", "a", "m", 900, None, None), ("sensor_2", "b", "m", 900, None, None), ("sensor_3", "b", "m", 900, None, None)]
    spark.createDataFrame(roster, ROSTER).write.parquet(str(tmp_path / "sensor_roster.parquet"))
    return str(tmp_path)


def summary(df):
    return sorted(map(str, df.select("sensor_id", "n", "min_epoch_s", "max_value").collect()))


@pytest.fixture()
def feed(spark, far):
    lines = [("max", f"sensor_1,{DAY},5"), ("max", f"sensor_1,{DAY * 1000},6"), ("late", f"sensor_2,{DAY * 1000},7"),
             ("late", "sensor_2,-9223372036854775808,8"), ("min", "sensor_9,1,1"), ("late", f"sensor_2,{DAY},1"),
             ("late", f"sensor_3,{DAY},2")]
    rows = [(i, topic, TS, line) for i, (topic, line) in enumerate(lines)]
    spark.createDataFrame(rows, RESULT_LINES).coalesce(1).write.parquet(os.path.join(far, "result_lines.parquet"))
    cells = [(f"sensor_1_max_values", f"cf:{s}", "cf:max_val", v, TS) for s, v in ((DAY, "1"), (DAY + 86400, "2"))]
    cells += [("late_events", f"cf:{DAY + 5}", q, v, TS) for q, v in (("cf:sensor", "sensor_4"), ("cf:value", "9"))]
    spark.createDataFrame(cells, SERIES_CELLS).write.parquet(os.path.join(far, "series_cells.parquet"))
    return far


def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, feed, tmp_path, monkeypatch):
    table = loaders.PartitionedUpsert(spark, str(tmp_path / "t"), str(tmp_path / "s"), loaders.LATE_TABLE, ["epoch_s"], ["day_no"])
    rows = lambda value, offset: spark.createDataFrame(
        [(DAY + i, "sensor_1", value, 1, offset, DAY // 86400) for i in range(3)], loaders.LATE_TABLE)
    table.merge(rows(1.0, 1), 0)
    replace = loaders.overwrite_partitions

    def stop_halfway(df, path, columns):
        replace(df.limit(1), path, columns)  # as if the old files were gone and one new file had landed
        raise OSError("stopped")

    monkeypatch.setattr(loaders, "overwrite_partitions", stop_halfway)
    update = rows(2.0, 2).where(f"epoch_s = {DAY}")
    with pytest.raises(OSError):
        table.merge(update, 1)
    monkeypatch.setattr(loaders, "overwrite_partitions", replace)
    table.merge(update, 1)
    assert sorted((r.epoch_s - DAY, r.value) for r in table.read().collect()) == [(0, 2.0), (1, 1.0), (2, 1.0)]


def test_silent_sensors(spark, tmp_path):
    lines = [f"sensor_1|{DAY}|1", f"sensor_2|{DAY + 2 * 86400}|1"]
    spark.createDataFrame([(i, TS, x) for i, x in enumerate(lines)], MESSAGES).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    roster = [(f"sensor_{i}", "a", "m", 900, None, None) for i in (1, 2)]
    spark.createDataFrame(roster, ROSTER).write.parquet(str(tmp_path / "sensor_roster.parquet"))
    got = fleet.silent_sensors_daily(spark, str(tmp_path)).collect()
    assert sorted((r.sensor_id[-1], r.day.day) for r in got) == [("1", 17), ("1", 18), ("2", 16), ("2", 17)]


def test_large_values_keep_their_bins(spark, tmp_path):
    lines = [f"sensor_1|{DAY}|{v}" for v in ("1e300", "-2.5", "-1e300", "9007199254740993")] + [f"sensor_1|{DAY + 86400}|0"]
    spark.createDataFrame([(i, TS, x) for i, x in enumerate(lines)], MESSAGES).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    bins = [r.bin_low for r in fleet.value_histogram_daily(spark, str(tmp_path)).collect()]
    assert sorted(bins) == [-1e300, -3.0, 9007199254740992.0, 1e300]


def test_gaps_and_coverage_with_far_seconds(spark, tmp_path):
    lines = ["sensor_1|-9223372036854775808|8.0", f"sensor_1|{DAY}|1", f"sensor_1|{DAY + 7200}|1", "sensor_1|9223372036854775807|6.0"]
    spark.createDataFrame([(i, TS, x) for i, x in enumerate(lines)], MESSAGES).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    spark.createDataFrame([("sensor_1", "a", "m", 900, None, None)], ROSTER).write.parquet(str(tmp_path / "sensor_roster.parquet"))
    gaps = sorted((r.gap_start_s, r.gap_end_s, r.gap_s) for r in quality.sensor_gaps(spark, str(tmp_path)).collect())
    assert gaps == [(-2**63, DAY, 2**63 - 1), (DAY, DAY + 7200, 7200), (DAY + 7200, 2**63 - 1, 2**63 - 1 - DAY - 7200)]
    days = health.interval_coverage_daily(spark, str(tmp_path)).collect()
    assert [(r.day, r.n_covered) for r in days] == [(dt.date(2022, 3, 16), 2)]
    assert [r.n_late for r in health.delay_tradeoff(spark, str(tmp_path)).collect()] == [0] * 5
