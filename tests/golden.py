"""A small hand-made message stream with known answers.

All readings here are made up for the tests.

Days start at 1647388800 (2022-03-16 UTC), 1647475200 and 1647561600. The
rows exercise window boundaries, ties, the shared clock, a sensor's first
row being late, and exact duplicates.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

DAY1, DAY2, DAY3 = 1647388800, 1647475200, 1647561600

# (seq, sensor_id, epoch_s, value, late)
ROWS = [
    (0, "sensor_1", 1647388800, 10.0, False),   # null clock; window start inclusive
    (1, "sensor_2", 1647389700, 7.5, False),
    (2, "sensor_1", 1647392400, 14.0, False),   # the maximum
    (3, "sensor_1", 1647390600, 14.0, False),   # ties with an earlier second and loses
    (4, "sensor_2", 1647475199, -1.5, False),   # last second of the day does not close it
    (5, "sensor_1", 1647396000, 6.0, False),    # far out of order yet on time; the minimum
    (6, "sensor_1", 1647394200, 6.0, False),    # ties for the minimum and loses
    (7, "sensor_1", 1647475200, 11.0, False),   # midnight closes day one for every sensor
    (8, "sensor_2", 1647399600, 99.0, True),    # late because of another sensor
    (9, "sensor_3", 1647399600, 0.25, True),    # a sensor's first row can be late
    (10, "sensor_2", 1647476100, 8.0, False),
    (11, "sensor_2", 1647476100, 8.0, False),   # exact duplicate counts twice
    (12, "sensor_1", 1647561600, 12.0, False),  # closes day two; day three stays open
]

# sensor_id, window_start_s, n, min, min at, max, max at, sum, avg
CLOSED = [
    ("sensor_1", DAY1, 5, 6.0, 1647396000, 14.0, 1647392400, 50.0, 10.0),
    ("sensor_1", DAY2, 1, 11.0, 1647475200, 11.0, 1647475200, 11.0, 11.0),
    ("sensor_2", DAY1, 2, -1.5, 1647475199, 7.5, 1647389700, 6.0, 3.0),
    ("sensor_2", DAY2, 2, 8.0, 1647476100, 8.0, 1647476100, 16.0, 8.0),
]

SCHEMA = pa.schema([("seq", pa.int64()), ("broker_ts", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def message_table(rows=ROWS, extra_lines=()) -> pa.Table:
    seqs, ts, lines = [], [], []
    for seq, sensor, epoch, value, _ in rows:
        seqs.append(seq)
        ts.append(dt.datetime.fromtimestamp(epoch + 5, dt.timezone.utc))
        lines.append(f"{sensor}|{epoch}|{value}")
    for seq, line in extra_lines:
        seqs.append(seq)
        ts.append(dt.datetime(2022, 3, 16, tzinfo=dt.timezone.utc))
        lines.append(line)
    return pa.table({"seq": seqs, "broker_ts": ts, "line": lines}, schema=SCHEMA)


def write_messages(data_dir: str, rows=ROWS, extra_lines=()) -> str:
    """Write the stream as ``sensor_messages.parquet`` in ``data_dir``."""
    os.makedirs(data_dir, exist_ok=True)
    pq.write_table(message_table(rows, extra_lines), os.path.join(data_dir, "sensor_messages.parquet"))
    return data_dir


def write_batches(data_dir: str, batches: list[list[int]]) -> str:
    """Write the stream as a folder of files, one per batch, oldest first."""
    folder = os.path.join(data_dir, "sensor_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    by_seq = {r[0]: r for r in ROWS}
    for i, seqs in enumerate(batches):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(message_table([by_seq[s] for s in seqs]), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return data_dir
