"""Period roll-ups of per-unit rates (open, close, low, high, mean, count) and key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions import dates
from fxmart.schemas import RATE


def ohlc_aggs(rate_col: str = "rate_per_unit", date_col: str = "rate_date"):
    """Aggregates of one period: open/close on the earliest/latest day with a rate,
    low/high, the mean rounded half-to-even to 4 places, and the count of all rows.

    ``min_by``/``max_by`` only see days with a non-NULL rate, so open and close
    skip missing rates, while ``days_count`` still counts those rows.
    """
    rate = F.col(rate_col)
    when_rated = F.when(rate.isNotNull(), F.col(date_col))
    return [
        F.min_by(rate, when_rated).alias("open_rate"),
        F.max_by(rate, when_rated).alias("close_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        F.bround(F.avg(rate), 4).cast(RATE).alias("avg_rate"),
        F.count(F.lit(1)).alias("days_count"),
    ]


def period_rates(rates: DataFrame, period: str = "week") -> DataFrame:
    """Per series (``feed_id``, ``char_code``) and period, the OHLC roll-up.

    One two-phase hash aggregate: partial aggregates are combined map-side, so
    the shuffle carries one row per series, period and task.
    """
    if period == "week":
        start, end, names = dates.week_start, dates.week_end, ("week_start_date", "week_end_date")
    elif period == "month":
        start, end, names = dates.month_start, dates.month_end, ("month_start", "month_end")
    else:
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    grouped = rates.groupBy(
        "feed_id",
        F.col("char_code").alias("currency_code"),
        start("rate_date").alias(names[0]),
    ).agg(*ohlc_aggs())
    return grouped.select(
        "feed_id",
        "currency_code",
        names[0],
        F.date_add(F.col(names[0]), 6).alias(names[1]) if period == "week" else end(names[0]).alias(names[1]),
        "open_rate",
        "close_rate",
        "min_rate",
        "max_rate",
        "avg_rate",
        "days_count",
    )
