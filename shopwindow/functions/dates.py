"""Calendar ranges written as half-open bounds, so filters reach the Parquet scan.

``year(d) = y`` cannot be pushed into a Parquet row-group filter; ``d >= lo AND d < hi`` can.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def quarter_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    first_month = 3 * ((day.month - 1) // 3) + 1
    start = dt.date(day.year, first_month, 1)
    end = dt.date(day.year + (first_month == 10), (first_month + 2) % 12 + 1, 1)
    return start, end


def in_range(col: Column, start, end, as_timestamp: bool = False) -> Column:
    """``start <= col < end``; with ``as_timestamp`` the bounds are wall-clock timestamps."""
    if as_timestamp:
        return (col >= ts_literal(start)) & (col < ts_literal(end))
    return (col >= F.lit(as_date(start))) & (col < F.lit(as_date(end)))


def in_years(col: Column, years, as_timestamp: bool = False) -> Column:
    """Membership in a set of calendar years as an OR of half-open ranges (merged when adjacent)."""
    spans: list[list[int]] = []
    for y in sorted(set(int(y) for y in years)):
        if spans and spans[-1][1] == y:
            spans[-1][1] = y + 1
        else:
            spans.append([y, y + 1])
    if not spans:
        return F.lit(False)
    return reduce(lambda a, b: a | b,
                  [in_range(col, dt.date(lo, 1, 1), dt.date(hi, 1, 1), as_timestamp) for lo, hi in spans])


def today() -> dt.date:
    """The current date in UTC, the time zone of every session, wherever the job is started."""
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value) -> Column:
    """A timestamp-without-zone literal, built from text so no zone conversion applies."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` without any time-zone conversion."""
    return F.timestamp_diff("MICROSECOND", start, end)
