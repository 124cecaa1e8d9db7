"""UTC calendar helpers. The session time zone is UTC (see questlog.session)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_AS_OF_DATE = dt.date(2024, 6, 15)


def as_timestamp(value) -> Column:
    """Literal timestamp from a datetime, date or ISO string (taken as UTC)."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value).cast("timestamp_ntz").cast("timestamp")


def as_date(value, default: dt.date = DEFAULT_AS_OF_DATE) -> dt.date:
    if value is None:
        return default
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def as_datetime(value, default: dt.datetime = DEFAULT_AS_OF) -> dt.datetime:
    if value is None:
        return default
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_literal(value: dt.datetime) -> Column:
    """Timestamp literal for a naive UTC datetime."""
    return F.lit(value).cast("timestamp_ntz").cast("timestamp")


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


# Largest Unix second a timestamp can hold here (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Unix seconds to timestamp; 0, NULL, non-numeric or out-of-range values give NULL."""
    s = seconds.cast("string").try_cast("double").try_cast("long")
    ok = s.isNotNull() & (s != 0) & (F.abs(s) <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_seconds(F.when(ok, s)))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text (with or without zone) as a UTC timestamp; NULL when
    unparseable or in year 1 (an "unset" marker some platforms send)."""
    cleaned = F.regexp_replace(text, "Z$", "+00:00")
    ts = F.coalesce(
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSS]XXX")),
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSS]")),
        F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd HH:mm:ss")),
    )
    return F.when(F.year(ts) > 1, ts)
