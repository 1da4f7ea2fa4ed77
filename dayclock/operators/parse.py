"""Parsing raw readings and result-feed lines into typed rows.

Both parsers keep every input row and add an ``error`` column (null for
accepted rows), so one scan yields the accepted rows and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclock.functions.numbers import (
    BLANK_CLASS, NUMBER_FRAGMENT, gated_number, number, strip_blanks, whole_number,
)
from dayclock.functions.timeparts import instant

MISSING_FIELD = "missing_field"
BAD_SENSOR_ID = "bad_sensor_id"
BAD_TIMESTAMP = "bad_timestamp"
BAD_VALUE = "bad_value"


def _fields(line: str, separator_regex: str):
    parts = F.split(F.col(line), separator_regex, -1)
    return parts, F.get(parts, 0), strip_blanks(F.get(parts, 1)), strip_blanks(F.get(parts, 2))


# A whole valid reading line in one pattern: an id without comma or pipe, a
# whole number and a number (each with blanks around it), then optional
# extra fields. It decides validity with one evaluation per message; the
# 64-bit range of the seconds is checked by the cast.
VALID_READING_LINE = (
    r"(?s)^[^|,]*\|" + BLANK_CLASS + r"*[+-]?[0-9]+" + BLANK_CLASS + r"*\|"
    + BLANK_CLASS + "*" + NUMBER_FRAGMENT + BLANK_CLASS + r"*(?:\|.*)?\z"
)


def _typed_fields(messages: DataFrame) -> DataFrame:
    """Stage the split fields once, so later expressions reuse them.

    For lines the pattern accepts, Spark's cast already ignores ASCII
    blanks and control characters; the character-set trim runs only when
    the plain cast fails (Unicode blanks, rare spellings of NaN).
    """
    parts = F.split(F.col("line"), r"\|", -1)
    staged = messages.select("*", parts.alias("_parts"))
    staged = staged.select(
        "*",
        F.col("line").rlike(VALID_READING_LINE).alias("_gate"),
        F.get(F.col("_parts"), 0).alias("_id"),
        F.get(F.col("_parts"), 1).alias("_f2"),
        F.get(F.col("_parts"), 2).alias("_f3"),
    )
    epoch = F.coalesce(F.col("_f2").try_cast("bigint"), strip_blanks(F.col("_f2")).try_cast("bigint"))
    value = F.coalesce(F.col("_f3").try_cast("double"), gated_number(strip_blanks(F.col("_f3"))))
    return staged.select("*", epoch.alias("_epoch"), value.alias("_gated_value"))


def _error(ok) -> "F.Column":
    """The first failing check; evaluated field by field only for rejects."""
    return (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("line").isNull() | (F.size(F.col("_parts")) < 3), F.lit(MISSING_FIELD))
        .when(F.col("_id").contains(","), F.lit(BAD_SENSOR_ID))
        .when(whole_number(strip_blanks(F.col("_f2"))).isNull(), F.lit(BAD_TIMESTAMP))
        .when(number(strip_blanks(F.col("_f3"))).isNull(), F.lit(BAD_VALUE))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``sensor_id|epoch_seconds|value`` lines.

    Adds ``sensor_id``, ``epoch_s``, ``event_time``, ``value`` and ``error``.
    The first failing check names the error: fewer than three fields or a
    null line (missing_field), a comma in the id (bad_sensor_id), seconds
    that are not a whole 64-bit number (bad_timestamp), a value that is not
    a number (bad_value). The id is kept exactly; blanks and control
    characters around the seconds and the value are ignored; fields after
    the third are ignored. Rejected rows carry null typed fields.
    """
    staged = _typed_fields(messages)
    ok = F.col("_gate") & F.col("_epoch").isNotNull()
    return staged.select(
        *messages.columns,
        F.when(ok, F.col("_id")).alias("sensor_id"),
        F.when(ok, F.col("_epoch")).alias("epoch_s"),
        F.when(ok, instant(F.col("_epoch"))).alias("event_time"),
        F.when(ok, F.col("_gated_value")).alias("value"),
        _error(ok).alias("error"),
    )


def valid_readings(parsed: DataFrame, *further: str) -> DataFrame:
    """Accepted readings: seq, sensor_id, epoch_s, event_time, value and the columns ``further``."""
    return parsed.where(F.col("error").isNull()).select(
        "seq", "sensor_id", "epoch_s", "event_time", "value", *further
    )


def readings_of(messages: DataFrame, *further: str) -> DataFrame:
    """Accepted readings straight from raw messages (the hot path), with the message
    columns ``further``.

    Only the line pattern and the seconds cast decide validity, so the
    filter Catalyst pushes below the projection stays cheap. Messages that went through
    ``parse_messages`` before are not parsed again.
    """
    if "error" in messages.columns:
        return valid_readings(messages, *further)
    staged = _typed_fields(messages).where(F.col("_gate") & F.col("_epoch").isNotNull())
    return staged.select(
        "seq",
        F.col("_id").alias("sensor_id"),
        F.col("_epoch").alias("epoch_s"),
        instant(F.col("_epoch")).alias("event_time"),
        F.col("_gated_value").alias("value"),
        *further,
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Quarantined messages: seq, line unchanged, error."""
    return parsed.where(F.col("error").isNotNull()).select("seq", "line", "error")


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse ``sensor,seconds,value`` feed lines.

    Adds ``metric`` (the topic), ``sensor_id``, ``epoch_s``, ``value`` and
    ``error`` (missing_field, bad_timestamp or bad_value; null when accepted).
    The sensor id is field 1 kept exactly.
    """
    parts, f1, f2, f3 = _fields("line", ",")
    staged = lines.select(
        "*",
        F.size(parts).alias("_n_fields"),
        f1.alias("_id"),
        whole_number(f2).alias("_epoch"),
        number(f3).alias("_value"),
    )
    error = (
        F.when(F.col("line").isNull() | (F.col("_n_fields") < 3), F.lit(MISSING_FIELD))
        .when(F.col("_epoch").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("_value").isNull(), F.lit(BAD_VALUE))
    )
    ok = error.isNull()
    return staged.select(
        *lines.columns,
        F.col("topic").alias("metric"),
        F.when(ok, F.col("_id")).alias("sensor_id"),
        F.when(ok, F.col("_epoch")).alias("epoch_s"),
        F.when(ok, F.col("_value")).alias("value"),
        error.alias("error"),
    )
