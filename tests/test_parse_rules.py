"""Parsing against a plain Python statement of the rules on random lines.

The lines are made up for the test: ids, seconds and values assembled from
valid and deliberately broken pieces, with blanks, control characters and
Unicode spaces around them.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import unicodedata

import pytest

from dayclock.operators.parse import parse_messages, readings_of
from dayclock.sources.tables import MESSAGES

BLANKS = "".join(chr(c) for c in range(0x110000)
                 if unicodedata.category(chr(c)) in ("Cc", "Zs", "Zl", "Zp"))
WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def reference_parse(line):
    """(error, sensor_id, epoch_s, value) by the rules, in plain Python."""
    if line is None:
        return ("missing_field", None, None, None)
    fields = line.split("|")
    if len(fields) < 3:
        return ("missing_field", None, None, None)
    if "," in fields[0]:
        return ("bad_sensor_id", None, None, None)
    seconds = fields[1].strip(BLANKS)
    if not WHOLE.fullmatch(seconds) or not -(2 ** 63) <= int(seconds) < 2 ** 63:
        return ("bad_timestamp", None, None, None)
    text = fields[2].strip(BLANKS)
    if not (DECIMAL.fullmatch(text) or SPECIAL.fullmatch(text)):
        return ("bad_value", None, None, None)
    low = text.lower().lstrip("+")
    value = float("nan") if low in ("nan", "-nan") else float(text)
    return (None, fields[0], int(seconds), value)


PADS = ["", "", "", " ", "  ", "\t", "\r\n", "\x00", "\x7f", "\x85", " ", "　", " ", "​"]
IDS = ["sensor_1", "sensor_7", "", " sensor_1", "Sensor_2", "sensor_７", "a,sensor_3", "s|x", "sen sor"]
SECONDS = ["1744006507", "0", "-5", "+12", "007", "1744006507.5", "", "9223372036854775807",
           "9223372036854775808", "-9223372036854775808", "１７４４", "12a", "1e3", " "]
VALUES = ["9.5", "14", "-2.5", "1e-05", "1.0E7", ".5", "5.", "+3", "NaN", "nan", "-nan", "inf", "-Infinity",
          "INFINITY", "+inf", "8f", "0x10", "1_0", "", "n/a", "１２", "1e400", "-0.0", "1.5.2", "e5", "Infinit"]


def _line(rng: random.Random):
    if rng.random() < 0.03:
        return None
    if rng.random() < 0.03:
        return rng.choice(["", "junk", "a;b;c", "||", "|||"])
    parts = [rng.choice(IDS),
             rng.choice(PADS) + rng.choice(SECONDS) + rng.choice(PADS),
             rng.choice(PADS) + rng.choice(VALUES) + rng.choice(PADS)]
    if rng.random() < 0.1:
        parts = parts[:2]
    if rng.random() < 0.1:
        parts.append(rng.choice(["extra", "", "x|y"]))
    return "|".join(parts)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("seed", [11, 12])
def test_parser_follows_the_rules(spark, seed):
    rng = random.Random(seed)
    lines = [_line(rng) for _ in range(4000)]
    rows = [(i, dt.datetime(2025, 1, 1), line) for i, line in enumerate(lines)]
    messages = spark.createDataFrame(rows, MESSAGES)
    got = {r.seq: (r.error, r.sensor_id, r.epoch_s, r.value)
           for r in parse_messages(messages).select("seq", "error", "sensor_id", "epoch_s", "value").collect()}
    fast = {r.seq: (None, r.sensor_id, r.epoch_s, r.value) for r in readings_of(messages).collect()}
    for seq, line in enumerate(lines):
        want = reference_parse(line)
        assert all(_same(a, b) for a, b in zip(got[seq], want)), (line, got[seq], want)
        if want[0] is None:
            assert all(_same(a, b) for a, b in zip(fast[seq], want)), (line, fast[seq], want)
        else:
            assert seq not in fast, line
    errors = {v[0] for v in got.values()}
    assert errors == {None, "missing_field", "bad_sensor_id", "bad_timestamp", "bad_value"}
