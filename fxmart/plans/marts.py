"""The two marts and the analyses built on the same per-series windows.

* weekly (and monthly) OHLC roll-ups -- one two-phase aggregate each;
* the volatility mart -- returns, 30-row rolling mean, volatility and mean
  return, z-score and anomaly flag -- one exchange and one sort per series;
* the daily incremental and standalone variants, which cut the input to a
  short slice before the window so the work stays bounded;
* backfills of those daily runs over a range of days, done in one pass over the
  series: which runs see a row's whole frame follows from the dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.operators import storage
from fxmart.operators.aggregates import period_rates
from fxmart.operators.filters import calendar_week, trailing_days
from fxmart.operators.windows import (
    DailyRuns,
    latest_version,
    volatility_rows,
    with_returns,
)
from fxmart.sources.tables import read_table

WEEKLY_ORDER = ["feed_id", "currency_code", "week_start_date"]
SERIES_ORDER = ["feed_id", "currency_code", "rate_date"]

VOLATILITY_COLUMNS = [f.name for f in schemas.VOLATILITY.fields if f.name != "version"]
LEVEL_COLUMNS = [f.name for f in schemas.VOLATILITY_LEVEL.fields if f.name != "version"]


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rates")


# ---------------------------------------------------------------- weekly mart


def weekly_rates(rates: DataFrame, at=None) -> DataFrame:
    """Weekly mart rows: per series and Monday-based week, OHLC, mean and day count."""
    return period_rates(rates, "week").withColumn("version", session.stamp(at))


def weekly_rates_for(rates: DataFrame, day, at=None) -> DataFrame:
    """Weekly mart rows for the single calendar week holding ``day``."""
    return weekly_rates(calendar_week(rates, day), at)


def monthly_rates(rates: DataFrame) -> DataFrame:
    """Per series and calendar month: OHLC, mean and day count."""
    return period_rates(rates, "month")


def save_weekly(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store weekly rows ordered by series and week; ``mode`` 'overwrite' or 'append'."""
    save = storage.overwrite_table if mode == "overwrite" else storage.append_versions
    save(df, path, schemas.WEEKLY, "week_start_date", WEEKLY_ORDER)
    return storage.read_table(spark, path, schemas.WEEKLY)


def weekly_rates_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Rebuild the weekly mart over all history and return the stored table."""
    mart = weekly_rates(_rates(spark, root), at)
    return save_weekly(spark, mart, f"{session.work_dir(spark, 'weekly_rates')}/mart", "overwrite")


def weekly_rates_for_job(spark: SparkSession, root: str, day="2024-06-26", at=None) -> DataFrame:
    """The standalone weekly run for the week holding ``day``, appended with a new version."""
    rows = weekly_rates_for(_rates(spark, root), day, at)
    return save_weekly(spark, rows, f"{session.work_dir(spark, 'weekly_rates_for')}/mart", "append")


def monthly_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly roll-up of ``rates``."""
    return monthly_rates(_rates(spark, root))


def latest_weekly_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored weekly mart read as its latest version per key."""
    return latest_version(read_table(spark, root, "weekly_store"), schemas.WEEKLY_KEY)


def weekly_append_versions_job(spark: SparkSession, root: str, day="2024-06-26", at=None) -> DataFrame:
    """Append one standalone weekly run to a copy of the stored mart and read back latest versions.

    The run's version is the run time, moved past the newest stored version if
    the clock is behind it, so the new rows always win.
    """
    store = read_table(spark, root, "weekly_store")
    path = f"{session.work_dir(spark, 'weekly_append_versions')}/mart"
    storage.write_table(store, path, schemas.WEEKLY, "week_start_date", WEEKLY_ORDER)
    newest = storage.read_table(spark, path, schemas.WEEKLY).agg(F.max("version")).first()[0]
    version = session.run_time(at)
    if newest is not None:
        newest = session.run_time(newest)
        if version <= newest:
            version = newest + dt.timedelta(seconds=1)
    rows = weekly_rates_for(_rates(spark, root), day, version)
    storage.append_versions(rows, path, schemas.WEEKLY, "week_start_date", WEEKLY_ORDER)
    return latest_version(storage.read_table(spark, path, schemas.WEEKLY), schemas.WEEKLY_KEY)


# ------------------------------------------------------------ volatility mart


def volatility(rates: DataFrame, at=None, n: int = 30, threshold: float = 2.0, keep=()) -> DataFrame:
    """The volatility mart over all of ``rates``: z-score of the return, full frames only; ``keep`` names more columns of it."""
    rows = volatility_rows(rates, n=n, score="return", threshold=threshold, keep=keep)
    return rows.select(*VOLATILITY_COLUMNS, session.stamp(at).alias("version"), *keep)


def volatility_increment(rates: DataFrame, day, at=None, n: int = 30) -> DataFrame:
    """The incremental daily run: the volatility rules on the ``n + 1`` days ending on ``day`` alone."""
    return volatility(trailing_days(rates, day, n), at, n)


def volatility_level(rates: DataFrame, day, at=None, n: int = 30, threshold: float = 2.0) -> DataFrame:
    """The standalone score of ``day`` from the ``n`` days ending on it, z-score of the rate level."""
    rows = volatility_rows(trailing_days(rates, day, n - 1), n=n, score="level", threshold=threshold)
    return rows.select(*LEVEL_COLUMNS, session.stamp(at).alias("version"))


def save_volatility(spark: SparkSession, df: DataFrame, path: str, schema=schemas.VOLATILITY, mode="overwrite") -> DataFrame:
    """Store volatility rows ordered by series and date."""
    storage.write_table(df, path, schema, "rate_date", SERIES_ORDER, mode=mode)
    return storage.read_table(spark, path, schema)


def volatility_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Rebuild the volatility mart over all history and return the stored table."""
    mart = volatility(_rates(spark, root), at)
    return save_volatility(spark, mart, f"{session.work_dir(spark, 'volatility')}/mart")


def volatility_increment_job(spark: SparkSession, root: str, day="2024-06-26", at=None) -> DataFrame:
    """The incremental daily volatility run for ``day``, appended with a new version."""
    rows = volatility_increment(_rates(spark, root), day, at)
    return save_volatility(spark, rows, f"{session.work_dir(spark, 'volatility_increment')}/mart", mode="append")


def volatility_level_job(spark: SparkSession, root: str, day="2024-06-26", at=None) -> DataFrame:
    """The level-scored run for ``day``, written to its own table."""
    rows = volatility_level(_rates(spark, root), day, at)
    path = f"{session.work_dir(spark, 'volatility_level')}/mart"
    return save_volatility(spark, rows, path, schema=schemas.VOLATILITY_LEVEL, mode="append")


def _seen_by_runs(rates: DataFrame, runs: DailyRuns) -> DataFrame:
    """The rates that at least one of the runs sees."""
    return rates.where(F.col("rate_date").between(F.date_sub(runs.first, runs.span), runs.last))


def volatility_level_history(rates: DataFrame, start, end, n: int = 30) -> DataFrame:
    """The standalone level score for every day from ``start`` to ``end``, one run per day, in one pass.

    A run reports its own day alone, so the last run that may report a row is the one of its day.
    """
    first, last = (F.lit(day).cast("date") for day in (start, end))
    seen = _seen_by_runs(rates, DailyRuns(first, last, n - 1))
    return volatility_rows(seen, n=n, score="level", runs=DailyRuns(first, F.col("rate_date"), n - 1)).select(*LEVEL_COLUMNS)


def incremental_replay(rates: DataFrame, start, end, n: int = 30) -> DataFrame:
    """Replay the incremental daily run for each day from ``start`` to ``end`` and keep, per key,
    the row of the newest run that emitted it.

    Which run that is follows from the dates of the row's frame, so each row is computed
    once, in one pass over its series. Of rows that share a key, the last one counts.
    """
    runs = DailyRuns(*(F.lit(day).cast("date") for day in (start, end)), n)
    rows = volatility_rows(_seen_by_runs(rates, runs), n=n, score="return", runs=runs)
    following = F.lead("rate_date").over(Window.partitionBy("feed_id", "currency_code").orderBy("rate_date"))
    rows = rows.select(*VOLATILITY_COLUMNS, following.alias("_following"))
    return rows.where(~F.col("_following").eqNullSafe(F.col("rate_date"))).drop("_following")


def volatility_level_history_job(spark: SparkSession, root: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """The level score for every day from ``start`` to ``end``."""
    return volatility_level_history(_rates(spark, root), start, end)


def incremental_replay_job(spark: SparkSession, root: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """The incremental run replayed for every day from ``start`` to ``end``."""
    return incremental_replay(_rates(spark, root), start, end)


def stored_shape(rows: DataFrame, at=None) -> DataFrame:
    """Conform the rows of ``volatility_rows`` to the stored table's declared types.

    Statistics are truncated toward zero to 4 places, NULLs become 0, the flag
    becomes 0/1 and the mean-return column is dropped; columns match by name.
    """
    zero = F.lit(0).cast(schemas.RATE)
    out = rows.select(
        "currency_code",
        "feed_id",
        "rate_date",
        F.coalesce("rate_per_unit", zero).alias("rate_per_unit"),
        F.coalesce("daily_return_pct", zero).alias("daily_return_pct"),
        F.coalesce("daily_return_abs", zero).alias("daily_return_abs"),
        F.coalesce("rolling_avg_truncated", zero).alias("rolling_avg_30d"),
        F.coalesce("rolling_volatility_truncated", zero).alias("rolling_volatility_30d"),
        F.coalesce("z_score", F.lit(0.0)).alias("z_score"),
        F.when(F.col("is_anomaly"), F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("is_anomaly"),
        session.stamp(at).alias("version"),
    )
    return storage.conform(out, schemas.VOLATILITY_STORED)


def volatility_ddl_shape_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """The volatility mart of ``rates`` in the stored table's declared shape."""
    return stored_shape(volatility_rows(_rates(spark, root)), at)


# ------------------------------------------------------- analyses on returns


def daily_returns(rates: DataFrame) -> DataFrame:
    """Every rates row with its previous observation and daily returns (no window gate)."""
    df = with_returns(rates.select("feed_id", "char_code", "rate_date", "rate_per_unit"))
    return df.select(
        "feed_id",
        F.col("char_code").alias("currency_code"),
        "rate_date",
        "rate_per_unit",
        "prev_date",
        "prev_rate",
        "daily_return_pct",
        "daily_return_abs",
        F.datediff("rate_date", "prev_date").alias("gap_days"),
    )


def daily_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of every ``rates`` row."""
    return daily_returns(_rates(spark, root))


def series_gaps(rates: DataFrame) -> DataFrame:
    """Calendar gaps between consecutive rows of each series (weekends count)."""
    w = Window.partitionBy("feed_id", "char_code").orderBy("rate_date")
    df = rates.select("feed_id", "char_code", "rate_date").withColumn(
        "prev_date", F.lag("rate_date").over(w)
    )
    df = df.where(F.datediff("rate_date", "prev_date") > 1)
    return df.select(
        "feed_id",
        F.col("char_code").alias("currency_code"),
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("rate_date", 1).alias("gap_end"),
        (F.datediff("rate_date", "prev_date") - 1).alias("missing_days"),
    )


def series_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar gaps of every ``rates`` series."""
    return series_gaps(_rates(spark, root))


def largest_moves(rates: DataFrame, k: int = 10) -> DataFrame:
    """Per currency across all feeds, the ``k`` largest daily moves by absolute percent return.

    Returns are computed per series; the top-k per currency is a row_number
    filter, which Spark plans with a partial group limit before the shuffle,
    so each task sends at most ``k`` rows per currency and a currency quoted
    by every feed never gathers its rows in one task.
    """
    moves = daily_returns(rates).where(F.col("daily_return_pct").isNotNull())
    w = Window.partitionBy("currency_code").orderBy(
        F.abs("daily_return_pct").desc(), F.col("feed_id").asc(), F.col("rate_date").asc()
    )
    ranked = moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "currency_code",
        F.col("rank").cast("int").alias("rank"),
        "feed_id",
        "rate_date",
        "rate_per_unit",
        "prev_rate",
        "daily_return_pct",
    )


def largest_moves_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest daily moves per currency."""
    return largest_moves(_rates(spark, root))


def cross_rates(rates: DataFrame) -> DataFrame:
    """Cross rates between every ordered pair of codes quoted by a feed on the same day.

    The key of ``rates`` allows one row per code in a feed-day, and rates hold
    only the kept codes, so a feed-day has at most eight quotes. They are
    gathered per feed-day in one shuffle and the pairs are expanded in place,
    instead of a self-join that would shuffle the table twice.
    """
    quoted = rates.where(F.col("rate_per_unit") > 0).select(
        "feed_id", "rate_date", F.struct(F.col("char_code").alias("code"), F.col("rate_per_unit").cast("double").alias("rate")).alias("q")
    )
    day = quoted.groupBy("feed_id", "rate_date").agg(F.collect_list("q").alias("qs"))
    pairs = F.flatten(
        F.transform(
            "qs",
            lambda a: F.transform(
                F.filter("qs", lambda b: b["code"] != a["code"]),
                lambda b: F.struct(
                    a["code"].alias("base_code"),
                    b["code"].alias("quote_code"),
                    (a["rate"] / b["rate"]).alias("cross_rate"),
                ),
            ),
        )
    )
    return day.select("feed_id", "rate_date", F.inline(pairs))


def cross_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross rates per feed and day."""
    return cross_rates(_rates(spark, root))


def anomaly_report(rates: DataFrame, feeds: DataFrame, currencies: DataFrame) -> DataFrame:
    """The volatility mart's anomalies with feed and currency names, for review."""
    anomalies = volatility_rows(rates).where(F.col("is_anomaly"))
    names = currencies.select(F.col("char_code").alias("currency_code"), F.col("name").alias("currency_name"))
    report = anomalies.join(feeds.select("feed_id", "feed_name"), "feed_id", "left").join(
        names, "currency_code", "left"
    )
    return report.select(
        "feed_id",
        "feed_name",
        "currency_code",
        "currency_name",
        "rate_date",
        "rate_per_unit",
        "daily_return_pct",
        "z_score",
    )


def anomaly_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Volatility anomalies with feed and currency names."""
    return anomaly_report(
        _rates(spark, root), read_table(spark, root, "feeds"), read_table(spark, root, "currencies")
    )


def approx_return_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency, the exact count of returns and their 1st, 50th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per currency (partial
    aggregation), with rank error at most ``n / accuracy``.
    """
    returns = daily_returns(rates).where(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx(F.col("daily_return_pct").cast("double"), [0.01, 0.5, 0.99], accuracy)
    out = returns.groupBy("currency_code").agg(F.count(F.lit(1)).alias("returns"), q.alias("q"))
    return out.select(
        "currency_code",
        "returns",
        F.col("q")[0].alias("q01"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q99"),
    )


def approx_return_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Return percentiles per currency."""
    return approx_return_quantiles(_rates(spark, root))



def feed_outliers(rates: DataFrame, feeds: DataFrame, threshold_pct: float = 5.0, min_feeds: int = 3, accuracy: int = 10_000) -> DataFrame:
    """Each feed's quote against the consensus of all feeds quoting the same code, on the same day,
    in the same base currency.

    The consensus is the median per-unit rate (``percentile_approx``, a
    mergeable sketch, so a code quoted by every feed is combined map-side).
    The consensus table has one row per base currency, code and day -- the
    calendar and the code lists bound it -- and is joined back to the quotes.
    A quote is an outlier when it is more than ``threshold_pct`` percent off
    the consensus of at least ``min_feeds`` feeds.
    """
    quotes = rates.where(F.col("rate_per_unit") > 0).join(feeds.select("feed_id", "base_code"), "feed_id")
    group = ["base_code", "char_code", "rate_date"]
    consensus = quotes.groupBy(*group).agg(
        F.percentile_approx(F.col("rate_per_unit"), 0.5, accuracy).alias("consensus_rate"),
        F.count(F.lit(1)).alias("feeds"),
    )
    out = quotes.join(consensus, group)
    deviation = (F.col("rate_per_unit").cast("double") / F.col("consensus_rate").cast("double") - 1.0) * 100.0
    return out.select(
        "feed_id",
        "base_code",
        F.col("char_code").alias("currency_code"),
        "rate_date",
        "rate_per_unit",
        F.col("consensus_rate").cast(schemas.RATE).alias("consensus_rate"),
        "feeds",
        deviation.alias("deviation_pct"),
        ((F.abs(deviation) > threshold_pct) & (F.col("feeds") >= min_feeds)).alias("is_outlier"),
    )


def feed_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Quotes against the cross-feed median."""
    return feed_outliers(_rates(spark, root), read_table(spark, root, "feeds"))


def rates_asof(rates: DataFrame) -> DataFrame:
    """The rate in effect on every calendar day of each series, from its first to its last row.

    A day without a row (weekend, holiday, missing code) carries the latest
    earlier row with a rate; ``published_on`` tells which day that was. Each
    series is expanded to its own calendar span -- at most one row per day --
    and filled with ``last(..., ignorenulls)`` over a window per series, so
    the output grows with series times days and no group is larger than the
    calendar.
    """
    cols = ["feed_id", "char_code", "rate_date", "rate_per_unit"]
    quoted = rates.where(F.col("rate_per_unit").isNotNull()).select(*cols)
    spans = quoted.groupBy("feed_id", "char_code").agg(
        F.min("rate_date").alias("first_day"), F.max("rate_date").alias("last_day")
    )
    days = spans.select(
        "feed_id", "char_code", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    joined = days.join(
        quoted.withColumnRenamed("rate_date", "day").withColumn("published_on", F.col("day")),
        ["feed_id", "char_code", "day"],
        "left",
    )
    w = Window.partitionBy("feed_id", "char_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "feed_id",
        F.col("char_code").alias("currency_code"),
        "day",
        F.last("rate_per_unit", ignorenulls=True).over(w).alias("rate_per_unit"),
        F.last("published_on", ignorenulls=True).over(w).alias("published_on"),
    )


def rates_asof_job(spark: SparkSession, root: str) -> DataFrame:
    """The rate in effect on every calendar day of each series."""
    return rates_asof(_rates(spark, root))
