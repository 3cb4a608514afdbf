"""Row filters: kept currencies, trailing-day slices, calendar weeks and the full-window gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions import dates
from fxmart.functions.quotes import KEPT_CODES, is_kept


def filter_currencies(df: DataFrame, codes=KEPT_CODES, code_col: str = "CharCode") -> DataFrame:
    """Keep rows whose code is one of ``codes`` exactly (case and spaces count; NULL dropped)."""
    return df.where(is_kept(code_col, codes))


def trailing_days(df: DataFrame, day, lookback: int, date_col: str = "rate_date") -> DataFrame:
    """Rows from ``day - lookback`` to ``day``, both inclusive.

    Cut the input with this before any window: a date filter placed above a
    window is not pushed below it, and the slice is what bounds the work.
    """
    d = F.lit(day).cast("date")
    return df.where(F.col(date_col).between(F.date_sub(d, lookback), d))


def calendar_week(df: DataFrame, day, date_col: str = "rate_date") -> DataFrame:
    """Rows in the Monday-to-Sunday week holding ``day``, later days of that week included."""
    d = F.lit(day).cast("date")
    return df.where(F.col(date_col).between(dates.week_start(d), dates.week_end(d)))


def full_windows_only(df: DataFrame, n: int = 30, count_col: str = "window_rows") -> DataFrame:
    """Rows whose trailing frame holds ``n`` rows; apply after all windows."""
    return df.where(F.col(count_col) == n)
