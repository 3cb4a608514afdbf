"""Reports for risk, accounting and dashboards on top of the loaded rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart.functions.quotes import KEPT_CODES
from fxmart.functions.returns import pct_return
from fxmart.operators.windows import SERIES, series_window, with_returns
from fxmart.sources.tables import read_table


def return_correlations(rates: DataFrame) -> DataFrame:
    """How strongly the daily returns of each two currencies of a feed move together.

    A feed-day has one return per code at most. They are gathered per feed-day and
    the pairs are expanded in place; what the second shuffle carries is one row of sums per pair and task. Returns are whole
    hundredths, so the sums are exact, and a currency that never moves has exactly
    zero spread: its correlation is NULL.
    """
    returns = with_returns(rates.select(*SERIES, "rate_date", "rate_per_unit")).where(F.col("daily_return_pct").isNotNull())
    moves = F.struct(F.col("char_code").alias("code"), (F.col("daily_return_pct") * 100).cast("decimal(12,0)").alias("move"))
    day = returns.groupBy("feed_id", "rate_date").agg(F.array_sort(F.collect_list(moves)).alias("moves"))
    pairs = F.flatten(
        F.transform(
            "moves",
            lambda a: F.transform(
                F.filter("moves", lambda b: b["code"] > a["code"]),
                lambda b: F.struct(
                    a["code"].alias("code_a"), b["code"].alias("code_b"), a["move"].alias("x"), b["move"].alias("y")
                ),
            ),
        )
    )
    x, y, n = F.col("x"), F.col("y"), F.col("days").cast("decimal(10,0)")
    sums = day.select("feed_id", F.inline(pairs)).groupBy("feed_id", "code_a", "code_b").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
    )

    def spread(both, one, other):
        return (n * F.col(both) - F.col(one) * F.col(other)).cast("double")

    ratio = spread("sxy", "sx", "sy") / F.nullif(
        F.sqrt(spread("sxx", "sx", "sx")) * F.sqrt(spread("syy", "sy", "sy")), F.lit(0.0)
    )
    bounded = F.when(ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return sums.select("feed_id", "code_a", "code_b", "days", bounded.alias("correlation"))


def return_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily returns for every two currencies of each feed."""
    return return_correlations(read_table(spark, root, "rates"))


def rate_dashboard(rates: DataFrame, feeds: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each series' latest rate, its change over a week, a month and a year, and its yearly range.

    The latest date comes from a window over the series, and everything else from one
    aggregate with the same keys, so the rates are shuffled once.
    """
    last = F.max("rate_date").over(Window.partitionBy(*SERIES))
    rows = rates.where(F.col("rate_per_unit").isNotNull()).select(*SERIES, "rate_date", "rate_per_unit", last.alias("last"))

    def as_of(days: int):
        return F.max_by("rate_per_unit", F.when(F.col("rate_date") <= F.date_sub("last", days), F.col("rate_date")))

    year = F.when(F.col("rate_date") >= F.date_sub("last", 364), F.col("rate_per_unit"))
    spans = (7, 30, 365)
    series = rows.groupBy(*SERIES).agg(
        F.max("last").alias("rate_date"),
        as_of(0).alias("rate_per_unit"),
        *[as_of(days).alias(f"rate_{days}d") for days in spans],
        F.min(year).alias("low_365d"),
        F.max(year).alias("high_365d"),
    )
    names = currencies.select("char_code", F.col("name").alias("currency_name"))
    series = series.join(feeds.select("feed_id", "feed_name"), "feed_id", "left").join(names, "char_code", "left")
    return series.select(
        "feed_id", "feed_name", F.col("char_code").alias("currency_code"), "currency_name", "rate_date", "rate_per_unit",
        *[pct_return("rate_per_unit", f"rate_{days}d", "decimal(18,4)").alias(f"change_{days}d_pct") for days in spans],
        "low_365d", "high_365d",
    )


def rate_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest rate of every series with its changes and yearly range."""
    return rate_dashboard(*(read_table(spark, root, name) for name in ("rates", "feeds", "currencies")))


def rates_in_effect(rates: DataFrame, first: Column, last: Column) -> DataFrame:
    """(feed_id, char_code, day, rate_per_unit): each series' latest known rate on every day from ``first`` to ``last``."""
    until = F.least(F.date_sub(F.lead("rate_date").over(series_window()), 1), last)
    spans = rates.where(F.col("rate_per_unit").isNotNull()).select(
        *SERIES, "rate_per_unit", F.greatest("rate_date", first).alias("from"), until.alias("until")
    )
    return spans.where(F.col("from") <= F.col("until")).select(*SERIES, F.explode(F.sequence("from", "until")).alias("day"), "rate_per_unit")


def converted_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Payments per day in each feed's base currency, at the rate in effect on that day.

    payments: pay_date, char_code and value, one row per payment. They are first
    totalled per day and currency, a table that the calendar bounds. Each rate is then
    spread over the days on which it is the feed's latest, and meets the totals by day
    and currency. Feeds without a usable rate still have a row for every day.
    """
    totals = payments.groupBy("pay_date", "char_code").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    first, last = (F.lit(day).cast("date") for day in totals.agg(F.min("pay_date"), F.max("pay_date")).first())
    in_effect = rates_in_effect(rates, first, last).select(
        *SERIES, F.col("day").alias("pay_date"), F.col("rate_per_unit").cast("double").alias("rate")
    )
    converted = in_effect.join(totals, ["pay_date", "char_code"]).select(
        "feed_id", "pay_date", F.col("n").alias("converted"), (F.col("value") * F.col("rate")).alias("amount")
    )
    days = F.when(first.isNotNull(), F.sequence(first, last))
    every_day = rates.select("feed_id").distinct().select(
        "feed_id", F.explode(days).alias("pay_date"), F.lit(0).cast("long").alias("converted"), F.lit(None).cast("double").alias("amount")
    )
    per_feed = converted.unionByName(every_day).groupBy("feed_id", "pay_date").agg(
        F.sum("converted").alias("converted"), F.sum("amount").alias("amount_base")
    )
    per_day = totals.groupBy("pay_date").agg(F.sum("n").alias("payments"))
    return per_feed.join(per_day, "pay_date").select("feed_id", "pay_date", "payments", "converted", "amount_base")


def payments_from_events(events: DataFrame) -> DataFrame:
    """Payments (pay_date, char_code, value) from an event log that records amounts but no currency.

    Events with a time, a user and a finite value count. A user always pays in the
    same currency, one of the kept codes by the user's number.
    """
    known = F.col("ts").isNotNull() & F.col("user_id").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    code = F.get(F.array(*map(F.lit, KEPT_CODES)), F.pmod("user_id", F.lit(len(KEPT_CODES))).cast("int"))
    return events.where(known).select(F.col("ts").cast("date").alias("pay_date"), code.alias("char_code"), "value")


def converted_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments of the ``events`` table per feed and day, in the feed's base currency."""
    return converted_payments(payments_from_events(read_table(spark, root, "events")), read_table(spark, root, "rates"))
