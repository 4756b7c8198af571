"""Time conversions and calendar parts (session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def from_epoch_seconds(c) -> Column:
    """Epoch milliseconds to a timestamp floored to the whole second."""
    c = _col(c)
    return F.timestamp_millis(c - F.pmod(c, F.lit(1000)))


def weekday(ts, convention: str) -> Column:
    """Day of week under one of three numberings.

    ``monday0``: Monday 0 .. Sunday 6; ``sunday0``: Sunday 0 .. Saturday 6;
    ``sunday1``: Sunday 1 .. Saturday 7.
    """
    ts = _col(ts)
    if convention == "monday0":
        return F.weekday(ts)
    if convention == "sunday0":
        return F.dayofweek(ts) - 1
    if convention == "sunday1":
        return F.dayofweek(ts)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(ts, convention: str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday of a timestamp.

    The ISO week is stored beside the calendar year, so 2018-12-31 is week 1
    of year 2018.
    """
    ts = _col(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday(ts, convention).cast("int"),
    }
