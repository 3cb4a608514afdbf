"""Worked cases for account balances and their risk; all payments and rates are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fxmart.plans import accounts

RATES = [(1, "USD", "2024-01-10", "80"), (1, "USD", "2024-02-20", "88"), (1, "USD", "2024-04-05", "66"), (1, "EUR", "2024-04-05", None)]
PAYMENTS = [
    (1, 1, 7, "2024-01-15", "USD", "10"),
    (1, 1, 7, "2024-01-15", "USD", "10"),  # stored twice
    (2, 1, 7, "2024-03-01", "USD", "-4"),  # a month without a closing rate
    (3, 1, 7, "2024-01-09", "USD", "1"),
    (4, 1, 7, "2024-05-01", "EUR", "1"),
    (5, 1, 7, "2024-05-01", None, "1"),
    (6, 1, 7, "2024-05-01", "USD", None),
]


@pytest.fixture()
def booked(spark):
    rates = spark.createDataFrame(RATES, "feed_id long, char_code string, rate_date string, rate_per_unit string")
    rates = rates.withColumn("rate_date", F.col("rate_date").cast("date")).withColumn("rate_per_unit", F.col("rate_per_unit").cast("decimal(10,4)"))
    payments = spark.createDataFrame(PAYMENTS, "payment_id long, feed_id long, account_id long, pay_date string, char_code string, amount string")
    payments = payments.withColumn("pay_date", F.col("pay_date").cast("date")).withColumn("amount", F.col("amount").cast("decimal(14,2)"))
    return accounts.booked_payments(payments, rates), rates


def test_balances_follow_the_closing_rates(booked):
    payments, rates = booked
    rows = accounts.month_end_revaluation(payments, rates).orderBy("month_end").collect()
    assert [(r.month_end, r.balance, r.cost_base, r.value_base, r.gain_base) for r in rows] == [
        (dt.date(2024, 1, 31), D(10), D(800), D(800), D(0)),
        (dt.date(2024, 2, 29), D(10), D(800), D(880), D(80)),
        (dt.date(2024, 4, 30), D(6), D(448), D(396), D(-52)),
    ]
    problems = {r.payment_id: r.problem for r in accounts.unbooked_payments(payments).collect()}
    assert problems == {3: "no rate yet", 4: "no rate yet", 5: "no currency", 6: "no amount"}


def test_risk_is_the_worst_day_of_few(booked):
    payments, rates = booked
    [row] = accounts.value_at_risk(accounts.month_end_revaluation(payments, rates), rates).collect()
    assert (row.holdings_base, row.scenarios) == (D(396), 2)
    assert row.var_99 == row.shortfall_99 == pytest.approx(396 * 0.25)


def test_no_payments(booked):
    payments, rates = booked
    none = payments.select("payment_id", "feed_id", "account_id", "pay_date", "char_code", "amount").where("false")
    assert accounts.month_end_revaluation(accounts.booked_payments(none, rates), rates).isEmpty()


def test_payments_that_cannot_be_booked_are_written(spark, sf001, tmp_path):
    accounts.month_end_revaluation_job(spark, sf001, report=f"{tmp_path}/report")
    written = spark.read.parquet(f"{tmp_path}/report")
    assert written.count() > 0
    assert written.exceptAll(accounts.unbooked_payments_job(spark, sf001)).isEmpty()
