"""Accounts that hold foreign currency: what their balances are worth, and how much they could lose in a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart import session
from fxmart.operators.windows import SERIES
from fxmart.plans import marts
from fxmart.plans.analysis import rates_in_effect
from fxmart.sources.tables import read_table

POSITION = ["feed_id", "account_id", "char_code"]


def booked_payments(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Each payment once, with ``booked_rate``, its feed's rate in effect on the day, and ``problem`` if there is none.

    Rates are spread over the days on which they are the latest, so payments find theirs
    by feed, currency and day, and a busy currency is not gathered in one place.
    """
    payments = payments.dropDuplicates(["payment_id"])
    first, last = (F.lit(day).cast("date") for day in payments.agg(F.min("pay_date"), F.max("pay_date")).first())
    in_effect = rates_in_effect(rates, first, last).select(*SERIES, F.col("day").alias("pay_date"), F.col("rate_per_unit").alias("booked_rate"))
    problem = (
        F.when(F.col("char_code").isNull(), "no currency").when(F.col("amount").isNull(), "no amount").when(F.col("booked_rate").isNull(), "no rate yet")
    )
    return payments.join(in_effect, [*SERIES, "pay_date"], "left").withColumn("problem", problem)


def unbooked_payments(booked: DataFrame) -> DataFrame:
    """The payments that can't be valued, and why."""
    return booked.where(F.col("problem").isNotNull()).select(
        "payment_id", "feed_id", "account_id", "pay_date", "char_code", "amount", "problem"
    )


def month_end_revaluation(booked: DataFrame, rates: DataFrame) -> DataFrame:
    """Balance, cost and value of each account's currencies at every month's closing rate, and the gain.

    booked: the result of ``booked_payments``. Payments are totalled per month first. From the month of its
    first payment on, a position then meets every month in which its feed quotes the currency.
    """
    months = booked.where(F.col("problem").isNull()).groupBy(*POSITION, F.last_day("pay_date").alias("month_end")).agg(
        F.sum("amount").alias("amount"), F.sum(F.col("amount") * F.col("booked_rate")).alias("cost")
    )
    closing = rates.where(F.col("rate_per_unit").isNotNull()).groupBy(*SERIES, F.last_day("rate_date").alias("month_end")).agg(
        F.max_by("rate_per_unit", "rate_date").alias("closing_rate")
    )
    opened = months.groupBy(*POSITION).agg(F.min("month_end").alias("opened"))
    quoted = opened.join(closing, SERIES).where(F.col("month_end") >= F.col("opened")).drop("opened")
    # A month can have payments but no rate; it still counts for the balances after it.
    rows = months.unionByName(quoted, allowMissingColumns=True).groupBy(*POSITION, "month_end").agg(
        *[F.max(c).alias(c) for c in ("amount", "cost", "closing_rate")]
    )
    so_far = Window.partitionBy(*POSITION).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast(kind)

    rows = rows.withColumns({"balance": total("amount", "decimal(27,2)"), "cost_base": total("cost", "decimal(38,6)")})
    rows = rows.where(F.col("closing_rate").isNotNull())
    rows = rows.withColumn("value_base", (F.col("balance") * F.col("closing_rate")).cast("decimal(38,6)"))
    return rows.select(
        "feed_id", "account_id", F.col("char_code").alias("currency_code"), "month_end", "closing_rate",
        F.col("balance").cast("decimal(38,2)").alias("balance"), "cost_base", "value_base",
        (F.col("value_base") - F.col("cost_base")).cast("decimal(38,6)").alias("gain_base"),
    )


def value_at_risk(revaluation: DataFrame, rates: DataFrame) -> DataFrame:
    """What each account's latest holdings would have lost on every past day: the loss of the worst hundredth of days.

    revaluation: the result of ``month_end_revaluation``. A feed's returns are gathered
    into one list of days, which the calendar bounds, and every account goes through the
    list of its feed within its own row, so the losses themselves are never shuffled.
    """
    held = revaluation.groupBy("feed_id", "account_id", "currency_code").agg(F.max_by("value_base", "month_end").alias("holding"))
    accounts = held.groupBy("feed_id", "account_id").agg(
        F.sum("holding").cast("decimal(38,6)").alias("holdings_base"),
        F.map_from_entries(F.collect_list(F.struct("currency_code", F.col("holding").cast("double")))).alias("holdings"),
    )
    returns = marts.daily_returns(rates).where(F.col("daily_return_pct").isNotNull())
    move = F.struct(F.col("currency_code").alias("code"), F.col("daily_return_pct").cast("double").alias("pct"))
    days = returns.groupBy("feed_id", "rate_date").agg(F.array_sort(F.collect_list(move)).alias("moves"))
    days = days.groupBy("feed_id").agg(F.collect_list("moves").alias("days"))

    def loss(moves: Column) -> Column:
        """NULL on days without a return of a held currency."""
        own = F.filter(moves, lambda m: F.map_contains_key("holdings", m["code"]))
        gain = F.aggregate(own, F.lit(0.0), lambda total, m: total + F.element_at("holdings", m["code"]) * m["pct"] / 100)
        return F.when(F.size(own) > 0, -gain)

    losses = F.sort_array(F.array_compact(F.transform("days", loss)), asc=False)
    rows = accounts.join(days, "feed_id").select("feed_id", "account_id", "holdings_base", losses.alias("losses"))
    rows = rows.where(F.size("losses") > 0).withColumn("worst", F.slice("losses", 1, F.ceil(F.size("losses") / 100).cast("int")))
    return rows.select(
        "feed_id", "account_id", "holdings_base", F.size("losses").cast("long").alias("scenarios"),
        F.element_at("worst", -1).alias("var_99"),
        (F.aggregate("worst", F.lit(0.0), lambda total, x: total + x) / F.size("worst")).alias("shortfall_99"),
    )


def _booked(spark: SparkSession, root: str) -> DataFrame:
    return booked_payments(read_table(spark, root, "payments"), read_table(spark, root, "rates"))


def unbooked_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments of the ``payments`` table without a currency, an amount or a rate."""
    return unbooked_payments(_booked(spark, root))


def month_end_revaluation_job(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Every account's balances at month-end rates; payments that can't be booked are written to ``report``.

    Without a path, the report is the table ``unbooked_payments`` in a new working folder.
    """
    booked = _booked(spark, root)
    unbooked_payments(booked).write.parquet(report or f"{session.work_dir(spark, 'month_end_revaluation')}/unbooked_payments")
    return month_end_revaluation(booked, read_table(spark, root, "rates"))


def value_at_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """The one-day loss that each account's latest holdings exceed on one day in a hundred."""
    rates = read_table(spark, root, "rates")
    return value_at_risk(month_end_revaluation(_booked(spark, root), rates), rates)
