"""Time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86400
# Seconds that fit a Spark timestamp (microseconds in a signed 64-bit long).
MAX_TIMESTAMP_S = 9_223_372_036_854
# Days that fit a Spark date (a signed 32-bit number of days).
MAX_DAYS = 2**31 - 1


def window_no(epoch_s: Column, size_s: int = DAY_S) -> Column:
    """Number of the epoch-aligned window of ``size_s`` seconds holding ``epoch_s``.

    Rounds down, also for negative seconds, and exists for every 64-bit second.
    """
    size = F.lit(int(size_s)).cast("bigint")
    down = F.when((epoch_s < 0) & (epoch_s % size != 0), F.lit(1)).otherwise(F.lit(0))
    return F.call_function("div", epoch_s, size) - down


def window_start_s(epoch_s: Column, size_s: int = DAY_S) -> Column:
    """Start second of the window holding ``epoch_s``; null if it lies before the
    smallest 64-bit second."""
    return F.try_multiply(window_no(epoch_s, size_s), F.lit(int(size_s)).cast("bigint"))


def window_end_s(epoch_s: Column, size_s: int = DAY_S) -> Column:
    """End second (exclusive) of the window holding ``epoch_s``; null on overflow."""
    return F.try_multiply(window_no(epoch_s, size_s) + 1, F.lit(int(size_s)).cast("bigint"))


def instant(epoch_s: Column) -> Column:
    """Timestamp ``epoch_s`` seconds after 1970-01-01 UTC; null when out of range."""
    return F.when(
        epoch_s.between(-MAX_TIMESTAMP_S, MAX_TIMESTAMP_S), F.timestamp_seconds(epoch_s)
    )


def day_number(epoch_s: Column) -> Column:
    """Days from 1970-01-01 to the UTC date of ``epoch_s``; exists for every second."""
    return window_no(epoch_s, DAY_S)


def date_of(day_no: Column) -> Column:
    """Calendar date of a day number; null for days that no date type can hold
    (5.8 million years away, as a clock in microseconds reports)."""
    return F.when(day_no.between(-MAX_DAYS, MAX_DAYS), F.date_from_unix_date(day_no.cast("int")))


def utc_day(epoch_s: Column) -> Column:
    """UTC calendar date of ``epoch_s``."""
    return date_of(day_number(epoch_s))


def utc_day_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_day(F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint"))


def whole_seconds(ts: Column) -> Column:
    """Whole UTC seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def utc_text(epoch_s: Column) -> Column:
    """``epoch_s`` rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    sod = F.pmod(epoch_s, F.lit(DAY_S))
    return F.concat(
        utc_day(epoch_s).cast("string"),
        F.lit(" "),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(sod / 3600).cast("int"),
            F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
        ),
    )


def time_text(epoch_s: Column, tz: str = "UTC") -> Column:
    """``epoch_s`` rendered as ``yyyy-MM-dd HH:mm:ss`` in time zone ``tz``."""
    if tz == "UTC":
        return utc_text(epoch_s)
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    moment = start + F.make_dt_interval(secs=F.when(instant(epoch_s).isNotNull(), epoch_s).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), moment).cast("string")
