"""Per-series window operators: previous observation, rolling statistics, latest versions.

A series is one feed and one currency code. Daily series are bounded by the
calendar (at most one row per day), so partitioning windows by series keeps
every window partition small however many feeds there are; the shuffle key is
the series, never the currency alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.returns import abs_return, flag_anomaly, pct_return, z_score

SERIES = ["feed_id", "char_code"]


@dataclass(frozen=True)
class DailyRuns:
    """Runs that each see only the ``span`` days before their own day and that day, one for every day from ``first`` to ``last``."""

    first: Column
    last: Column
    span: int


def series_window(order_col: str = "rate_date"):
    """Rows of one series in date order."""
    return Window.partitionBy(*SERIES).orderBy(order_col)


def rolling_frame(n: int = 30):
    """The row and its ``n - 1`` preceding rows (rows, not days)."""
    return series_window().rowsBetween(-(n - 1), Window.currentRow)


def with_previous(df: DataFrame) -> DataFrame:
    """Add ``prev_rate`` and ``prev_date``: the series' previous row, whatever the gap."""
    w = series_window()
    return df.withColumn("prev_rate", F.lag("rate_per_unit").over(w)).withColumn(
        "prev_date", F.lag("rate_date").over(w)
    )


def with_returns(df: DataFrame) -> DataFrame:
    """Add ``prev_rate``, ``prev_date``, ``daily_return_pct`` and ``daily_return_abs``."""
    df = with_previous(df)
    return df.withColumn("daily_return_pct", pct_return("rate_per_unit", "prev_rate")).withColumn(
        "daily_return_abs", abs_return("rate_per_unit", "prev_rate")
    )


def rolling_count(n: int = 30) -> Column:
    """Rows in the trailing ``n``-row frame (1 to ``n``)."""
    return F.count(F.lit(1)).over(rolling_frame(n))


def rolling_avg(col, n: int = 30) -> Column:
    """Trailing ``n``-row mean of ``col``, skipping NULLs."""
    return F.avg(F.col(col).cast("double")).over(rolling_frame(n))


def rolling_volatility(col, n: int = 30) -> Column:
    """Population standard deviation over the frame (not the sample form, not annualised)."""
    return F.stddev_pop(F.col(col).cast("double")).over(rolling_frame(n))


def _frame_sums(df: DataFrame, n: int, runs: DailyRuns | None = None) -> DataFrame:
    """Exact sums over each row's trailing ``n``-row frame, from running totals.

    A sliding frame makes Spark re-aggregate every frame row for every row;
    a running total is one pass, and the frame's sum is the running total
    minus the one ``n`` rows earlier (``lag``). Rates are whole 1/10000 units
    and returns whole hundredths, so all sums are exact integers.

    With ``runs``, only rows whose whole frame some run sees are kept, as the newest
    such run computes them. Where the run does not see the row before the frame, it
    knows no return for the frame's first row, which is then left out of the sums.
    """
    w = series_window()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = (F.col("rate_per_unit") * 10000).cast("long")
    ret = (F.col("daily_return_pct") * 100).cast("long")
    ret_wide = ret.cast("decimal(38,0)")
    df = df.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.count(rate).over(running).alias("_rate_n"),
        F.sum(rate).over(running).alias("_rate_s"),
        F.count(ret).over(running).alias("_ret_n"),
        F.sum(ret).over(running).alias("_ret_s"),
        F.sum(ret_wide * ret_wide).over(running).alias("_ret_q"),
    )
    rate_sums, return_sums = ["_rate_n", "_rate_s"], ["_ret_n", "_ret_s", "_ret_q"]
    others = [c for c in df.columns if c not in rate_sums + return_sums]

    def before_frame(column: str) -> Column:
        return F.lag(column, n).over(w)

    earlier = {c: before_frame(c) for c in rate_sums + return_sums}
    if runs is None:
        return df.select(*others, *[(F.col(c) - F.coalesce(e, F.lit(0))).alias(c) for c, e in earlier.items()])
    run = F.least(F.date_add(F.lag("rate_date", n - 1).over(w), runs.span), runs.last)
    sees_before = F.coalesce(before_frame("rate_date") >= F.date_sub(run, runs.span), F.lit(False))
    earlier |= {c: F.when(sees_before, before_frame(c)).otherwise(F.lag(c, n - 1).over(w)) for c in return_sums}
    framed = [(F.col(c) - F.coalesce(e, F.lit(0))).alias(c) for c, e in earlier.items()]
    return df.select(*others, *framed, run.alias("_run")).where(F.col("_run") >= F.greatest("rate_date", runs.first))


def _places(ticks, parts=None) -> Column:
    """A whole number of 1/10000 units (or of ``parts`` times as many) as decimal(10,4)."""
    ticks = ticks if parts is None else (ticks / parts).cast("long")
    return (ticks.cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).try_cast("decimal(10,4)")


def _root_ratio(spread, n) -> Column:
    """The whole part of 100 * sqrt(spread) / n, exactly: the floating-point result is checked against the integers."""
    near = F.floor(F.sqrt(spread.cast("double")) * 100 / n)

    def fits(v):
        v = v.cast("decimal(18,0)") * n.cast("decimal(5,0)")
        return v * v <= spread * 10000

    return F.when(fits(near + 1), near + 1).when(fits(near), near).otherwise(near - 1)


def volatility_rows(
    rates: DataFrame,
    n: int = 30,
    score: str = "return",
    threshold: float = 2.0,
    runs: DailyRuns | None = None,
    keep=(),
) -> DataFrame:
    """Returns, rolling statistics, z-score and anomaly flag per series row, full frames only.

    Over the row and its ``n - 1`` predecessors, skipping NULLs: the mean
    rate, the population standard deviation of the percent returns and their
    mean. ``score="return"`` scores the day's return against the frame's mean
    return; ``score="level"`` scores the rate against the frame's mean rate;
    both divide by that deviation (NULL when it is 0). The statistics equal
    ``rolling_avg`` and ``rolling_volatility`` but come from exact running
    sums (see ``_frame_sums``); all windows share one partitioning and
    ordering, so Spark plans one exchange and one sort. The ``_truncated``
    columns are the mean rate and the deviation cut to four places, derived from
    the same integers, so that a value on a step is never cut below it.

    ``runs`` gives the rows as daily runs over short slices of the table report them,
    each as the newest run that reports it; ``rates`` then holds all days that the runs see.
    The columns in ``keep`` stay as they are.
    """
    base = rates.select(*SERIES, "rate_date", "rate_per_unit", *keep)
    df = _frame_sums(with_returns(base), n, runs)
    rate_n, ret_n = F.col("_rate_n"), F.col("_ret_n")
    spread = ret_n.cast("decimal(38,0)") * F.col("_ret_q") - F.col("_ret_s").cast("decimal(38,0)") * F.col(
        "_ret_s"
    ).cast("decimal(38,0)")
    df = df.select(
        *[c for c in df.columns if not c.startswith("_")],
        F.least(F.col("_pos"), F.lit(n)).alias("window_rows"),
        F.when(rate_n > 0, F.col("_rate_s") / rate_n / 10000.0).alias("rolling_avg_30d"),
        F.when(ret_n > 0, F.sqrt(spread.cast("double")) / ret_n / 100.0).alias("rolling_volatility_30d"),
        F.when(ret_n > 0, F.col("_ret_s") / ret_n / 100.0).alias("rolling_avg_return_30d"),
        F.when(rate_n > 0, _places(F.col("_rate_s") - F.col("_rate_s") % rate_n, rate_n)).alias("rolling_avg_truncated"),
        F.when(ret_n > 0, _places(_root_ratio(spread, ret_n))).alias("rolling_volatility_truncated"),
    )
    df = df.where(F.col("window_rows") == n)
    if score == "return":
        z = z_score("daily_return_pct", "rolling_avg_return_30d", "rolling_volatility_30d")
    elif score == "level":
        z = z_score("rate_per_unit", "rolling_avg_30d", "rolling_volatility_30d")
    else:
        raise ValueError(f"score must be 'return' or 'level', not {score!r}")
    df = df.withColumn("z_score", z).withColumn("is_anomaly", flag_anomaly("z_score", threshold))
    return df.withColumnRenamed("char_code", "currency_code")


def latest_version(df: DataFrame, keys, version_col: str = "version") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Written as an aggregate (``max_by`` over the row), so Spark combines
    versions map-side before the shuffle and a key with many versions never
    gathers its rows in one place.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(version_col)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*df.columns)
