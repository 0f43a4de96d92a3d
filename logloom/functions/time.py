"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def interval_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``seconds``-long interval holding ``ts``."""
    micros = F.unix_micros(_c(ts))
    step = F.lit(seconds * _MICROS_PER_SECOND).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the hour in UTC."""
    return interval_start(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of ``ts``."""
    hours = F.floor(F.unix_micros(_c(ts)) / F.lit(3600 * _MICROS_PER_SECOND))
    return F.pmod(hours, F.lit(24)).cast("int")


def parse_utc_compact(text: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmss`` as a UTC time; null unless it is a valid time."""
    t = _c(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    return F.when(t.rlike(r"\A[0-9]{12}[0-5][0-9]\z"), F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
        part(13, 2).cast("decimal(16,6)"), F.lit("UTC")))


def parse_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC time; null unless it is a valid time."""
    t = _c(text)
    return F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  parse_utc_compact(F.translate(t, "- :", "")))
