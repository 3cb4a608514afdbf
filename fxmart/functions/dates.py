"""Calendar helpers: week and month bounds, request URLs, UTC calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(day) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(_col(day), "week")


def week_end(day) -> Column:
    """The Sunday after ``week_start(day)``."""
    return F.date_add(week_start(day), 6)


def month_start(day) -> Column:
    """The first day of the month holding ``day``."""
    return F.trunc(_col(day), "month")


def month_end(day) -> Column:
    """The last day of the month holding ``day``."""
    return F.last_day(_col(day))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def request_url(day, base) -> Column:
    """``<base>?date_req=dd/MM/yyyy`` for the requested ``day``."""
    return F.concat(_col(base), F.lit("?date_req="), F.date_format(_col(day), "dd/MM/yyyy"))


def active_days(active_from, retired_on, start: str, end: str) -> Column:
    """Days from ``start`` to ``end`` on which a feed is active, as an array of dates.

    A feed is active from ``active_from`` (inclusive) until ``retired_on``
    (exclusive). The array is empty when the two ranges do not overlap.
    """
    lo = F.greatest(_col(active_from), F.lit(start).cast("date"))
    last_active = F.coalesce(F.date_sub(_col(retired_on), 1), F.lit(end).cast("date"))
    hi = F.least(last_active, F.lit(end).cast("date"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
