"""Feed loaders and readers over feeds landed in several files."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow.parquet as pq

from dayclock.plans import store
from dayclock.sources.tables import RESULT_LINES, ROSTER, table_path
from dayclock.streaming.feeds import  resume_all
from dayclock.streaming.loaders import load_metric_feeds


def _split_feed(src_dir: str, dst_dir: str, parts: int, reverse: bool) -> str:
    """Copy the test tables, landing result_lines as ``parts`` files whose
    order is the reverse of feed_offset order when ``reverse`` is set."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in ("series_cells", "sensor_roster"):
        shutil.copy(table_path(src_dir, name), table_path(dst_dir, name))
    table = pq.read_table(table_path(src_dir, "result_lines")).sort_by("feed_offset")
    folder = table_path(dst_dir, "result_lines")
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks.reverse()
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dst_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loading_in_batches_out_of_offset_order_gives_the_same_store(spark, sf001, tmp_path):
    split = _split_feed(sf001, str(tmp_path / "split"), parts=4, reverse=True)
    one = store.upsert_metrics(spark, sf001, out_dir=str(tmp_path / "one"))
    many = store.upsert_metrics(spark, split, out_dir=str(tmp_path / "many"), max_files_per_trigger=1)
    assert _rows(one) == _rows(many)
    late_one = store.upsert_late_events(spark, sf001, out_dir=str(tmp_path / "late-one"))
    late_many = store.upsert_late_events(spark, split, out_dir=str(tmp_path / "late-many"),
                                         max_files_per_trigger=1)
    assert _rows(late_one) == _rows(late_many)


def test_readers_resume_and_deliver_each_offset_once(spark, sf001, tmp_path):
    split = _split_feed(sf001, str(tmp_path / "split"), parts=3, reverse=False)
    folder = table_path(split, "result_lines")
    held_back = os.path.join(str(tmp_path), "held-back.parquet")
    last = sorted(os.listdir(folder))[-1]
    shutil.move(os.path.join(folder, last), held_back)
    out = str(tmp_path / "delivered")
    first = resume_all(spark, folder, out).count()
    # The held-back file lands later, together with a second copy of an earlier run.
    shutil.move(held_back, os.path.join(folder, last))
    again = pq.read_table(os.path.join(folder, sorted(os.listdir(folder))[0]))
    pq.write_table(again, os.path.join(folder, "part-99999.parquet"))
    delivered = resume_all(spark, folder, out)
    keys = [(r.topic, r.feed_offset) for r in delivered.collect()]
    expected = {(r["topic"], r["feed_offset"]) for r in pq.read_table(table_path(sf001, "result_lines")).to_pylist()}
    assert len(keys) == len(set(keys)) == len(expected)
    assert set(keys) == expected
    assert first < len(keys)


def test_each_feed_line_is_read_once(spark, tmp_path, reads):
    """Made-up lines, some without text, repeated or of an unknown sensor, into a new and a filled table."""
    count, look = reads
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    roster = spark.createDataFrame([("sensor_1", "a", "m", 900, None, None), (None, "a", "m", 900, None, None)], ROSTER)
    first = [(1, "max", None, "sensor_1,100,5"), (1, "max", None, "sensor_1,100,5"), (2, "max", None, None),
             (3, "min", None, "sensor_2,100,5"), (None, "avg", None, "sensor_1,100,4")]
    second = [(4, "max", None, "sensor_1,100,6"), (5, "sum", None, "sensor_1,later,6")]
    for number, lines in enumerate([first, second], 1):
        spark.createDataFrame(lines, RESULT_LINES).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(RESULT_LINES).parquet(feed).withColumn("line", look("line"))
        table = load_metric_feeds(spark, stream, roster, out)
        assert count.value == len(first) + (number - 1) * len(second)
    assert _rows(table.read().select("sensor_id", "metric", "epoch_s", "value", "feed_offset")) == [
        ("sensor_1", "avg", 100, 4.0, None), ("sensor_1", "max", 100, 6.0, 4)]
    assert _rows(spark.read.parquet(f"{out}/set_aside").select("topic", "feed_offset", "line", "reason")) == [
        ("max", 2, None, "missing_field"), ("min", 3, "sensor_2,100,5", "unregistered_sensor"),
        ("sum", 5, "sensor_1,later,6", "bad_timestamp")]
