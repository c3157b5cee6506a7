"""Calendar parts of event instants and look-back instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: Column | str) -> list[Column]:
    """Year, month and day of month of a wall-clock instant, as ints."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(c).cast("int").alias("year"),
        F.month(c).cast("int").alias("month"),
        F.dayofmonth(c).cast("int").alias("day"),
    ]


def day_of_week(ts: Column | str) -> Column:
    """Weekday number, Sunday 0 to Saturday 6.

    Spark's ``dayofweek`` counts Sunday as 1, so one is taken off.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.dayofweek(c) - 1).cast("int").alias("day_of_week")


def lookback(minutes: int = 120, now: Column | str | None = None) -> Column:
    """The instant ``minutes`` of wall-clock time before ``now``.

    ``now`` defaults to the current local timestamp; with a ``timestamp_ntz``
    input no zone or daylight-saving shift applies.
    """
    if now is None:
        base = F.localtimestamp()
    else:
        base = F.col(now) if isinstance(now, str) else now
    return base - F.make_dt_interval(mins=F.lit(minutes))
