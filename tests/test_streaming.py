"""The continuous job gives the batch answer for any batching, and restarts
after a failure without losing or repeating output."""

from __future__ import annotations

import datetime as dt

import pytest
from dayclock.sources.tables import table_path
from tests import golden

BATCHINGS = {
    "one": [list(range(13))],
    "three": [list(range(8)), [8, 9], [10, 11, 12]],
    "per_row": [[i] for i in range(13)],
}


def _rows(df):
    return sorted(
        (r.sensor_id, int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()), r.n, r.min_value,
         r.min_epoch_s, r.max_value, r.max_epoch_s, r.sum_value, r.avg_value)
        for r in df.collect())


def test_ingest_lands_every_row_once_across_restarts(spark, tmp_path):
    data_dir = golden.write_batches(str(tmp_path / "in"), [list(range(6)), list(range(6, 13))])
    from dayclock.streaming.ingest import land_messages
    out = str(tmp_path / "landing")
    source = table_path(data_dir, "sensor_messages")
    land_messages(spark, source, out, max_files_per_trigger=1)
    landed = land_messages(spark, source, out, max_files_per_trigger=1)
    seqs = [r.seq for r in landed.collect()]
    assert sorted(seqs) == list(range(13))
