"""Time expressions pinned to UTC, whatever the session time zone is."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2025-04-01`` or
    ``2025-07-01 00:00:00``; independent of ``spark.sql.session.timeZone``."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text.strip() else "%Y-%m-%d"
    dt = datetime.strptime(text.strip(), fmt)
    seconds = calendar.timegm(dt.timetuple())
    return F.timestamp_seconds(F.lit(seconds))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(1_000_000.0)
