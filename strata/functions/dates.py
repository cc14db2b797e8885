"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UTC = dt.timezone.utc


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_text(ts) -> Column:
    """ISO-8601 UTC text (``yyyy-MM-ddTHH:mm:ss.SSSZ``) of a TIMESTAMP."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC starting ``day``, as an aware datetime usable in a pushed-down filter."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=_UTC)


def before_day_end(ts: str, day: dt.date) -> Column:
    """``ts`` falls on or before UTC ``day``; a raw range, so it reaches the Parquet scan."""
    return F.col(ts) < F.lit(day_start(day + dt.timedelta(days=1)))


def on_day(ts: str, day: dt.date) -> Column:
    return (F.col(ts) >= F.lit(day_start(day))) & before_day_end(ts, day)


def in_range(ts: str, first: dt.date, last: dt.date) -> Column:
    return (F.col(ts) >= F.lit(day_start(first))) & before_day_end(ts, last)


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def last_event_date(events: DataFrame, ts: str = "event_time") -> dt.date:
    """The last UTC date with an event (one scalar brought to the driver)."""
    latest = events.agg(utc_date(F.max(ts)).alias("d")).first()["d"]
    if latest is None:
        raise ValueError("no events to pick a default date from")
    return latest
