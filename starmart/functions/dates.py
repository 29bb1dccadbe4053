"""Calendar parts of wall-clock timestamps.

Trip times are ``timestamp_ntz``: they carry no zone, so hour and date parts
are read straight off the value and never shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: str | Column, prefix: str) -> list[Column]:
    """Hour, day of month, month, year and weekday (1 = Sunday) of ``ts``.

    Columns are named ``<prefix>_hour`` and so on; a NULL time gives NULL parts.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.hour(c).alias(f"{prefix}_hour"),
        F.dayofmonth(c).alias(f"{prefix}_day"),
        F.month(c).alias(f"{prefix}_month"),
        F.year(c).alias(f"{prefix}_year"),
        F.dayofweek(c).alias(f"{prefix}_weekday"),
    ]


def pickup_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def week_start(ts: str | Column) -> Column:
    """Monday of the week holding a wall-clock time, as a date."""
    d = pickup_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed minutes from ``start`` to ``end`` as a double, microseconds kept."""
    return seconds_between(start, end) / 60.0


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed seconds from ``start`` to ``end`` as a double, microseconds kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / 1e6
