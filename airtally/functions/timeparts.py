"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day of ``ts`` in UTC, 0-23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), 24).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Minute of hour of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / (60 * MICROS_PER_SECOND)), 60).cast("int")


def utc_yyyymmdd(ts: Column | str) -> Column:
    """Date of ``ts`` in UTC as the number yyyyMMdd."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, microsecond exact."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_SECOND


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor(
        (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / MICROS_PER_SECOND
    ).cast("bigint")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Index of the ``seconds``-long interval holding ``ts``, counted from the epoch."""
    return F.floor(F.unix_micros(_col(ts)) / (seconds * MICROS_PER_SECOND)).cast("bigint")
