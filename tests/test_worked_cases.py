"""Small hand-built inputs with known answers, including odd rows (NULLs, junk, repeats)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from fxmart import schemas
from fxmart.operators import quality
from fxmart.plans import load, marts

RUN = "2027-01-01T00:00:00"


def raw_rows(spark, rows):
    """(feed_id, date, CharCode, Nominal, Value) tuples as landing rows."""
    full = [(f, dt.date.fromisoformat(d), None, c, n, None, v, dt.datetime(2026, 6, 2)) for f, d, c, n, v in rows]
    return spark.createDataFrame(full, schemas.RAW_QUOTES)


def rates_rows(spark, series, feed=1, code="USD"):
    """A rates table from (date, rate) pairs."""
    rows = [
        (feed, dt.date.fromisoformat(d), code, 1, None if r is None else D(str(r)), None if r is None else D(str(r)), dt.datetime(2026, 1, 1))
        for d, r in series
    ]
    return spark.createDataFrame(rows, schemas.RATES)


def test_normalisation_cases(spark):
    raw = raw_rows(spark, [
        (1, "2026-06-01", "USD", "1", "80,0000"),
        (1, "2026-06-01", "JPY", "100", "54,3250"),
        (1, "2026-06-01", "TRY", "10", "19,8765"),
        (1, "2026-06-01", "EUR", "1", None),
        (1, "2026-06-01", "AUD", "1", "n/a"),
        (1, "2026-06-01", "usd", "1", "junk"),
        (2, "2026-06-01", "USD", "1", "1 234,5"),
        (3, "2026-06-01", "USD", "1", "1000000,0"),
        (4, "2026-06-01", "USD", "0", "80,0000"),
        (5, "2026-06-01", "USD", "1", "80,0000"),
        (5, "2026-06-01", "USD", "1", "80,0000"),
        (6, "2026-06-01", "GBP", None, "5,0000"),
    ])
    got = {(r.feed_id, r.char_code): r.rate_per_unit for r in load.normalize_rates(raw, RUN).collect()}
    assert got == {
        (1, "USD"): D("80.0000"),
        (1, "JPY"): D("0.5433"),
        (1, "TRY"): D("1.9877"),
        (1, "EUR"): None,
        (6, "GBP"): None,
    }
    reasons = {(r.feed_id, r.reason): r.rows for r in quality.rejected_days(raw).collect()}
    assert reasons == {
        (2, "malformed_value"): 1,
        (3, "overflow"): 1,
        (4, "bad_nominal"): 1,
        (5, "duplicate_code"): 2,
    }


def test_key_violation_cases(spark):
    raw = raw_rows(spark, [
        (1, "2026-06-01", "USD", "1", "80,0000"),
        (1, "2026-06-01", "USD", "1", "80,0000"),
        (1, "2026-06-02", "USD", "1", "81,0000"),
        (1, "2026-06-07", "USD", "1", "82,0000"),
        (1, "2026-06-07", "USD", "1", "83,0000"),
        (1, "2026-06-07", "USD", "1", None),
        (1, "2026-06-08", "USD", "1", "84,0000"),
        (1, "2026-06-01", "EUR", "1", "90,0000"),
        (2, "2026-06-01", "USD", "1", "80,0000"),
        (3, "1969-12-31", "TRY", "1", None),
        (3, "1969-12-31", "TRY", "1", None),
        (4, "2026-06-01", "AUD", "1", "50,0000"),
        (4, "2026-06-01", "AUD", "1", "50,0000"),
    ])
    got = {(r.feed_id, str(r.date), r.char_code): (r.rows, r.distinct_values) for r in quality.quote_key_violations(raw).collect()}
    assert got == {
        (1, "2026-06-01", "USD"): (2, 1),
        (1, "2026-06-07", "USD"): (3, 2),
        (3, "1969-12-31", "TRY"): (2, 0),
    }


def test_weekly_cases(spark):
    usd = [("2026-06-01", 80), ("2026-06-03", 82.5), ("2026-06-05", 79), ("2026-06-07", 81), ("2026-06-08", 83)]
    rates = (
        rates_rows(spark, usd)
        .unionByName(rates_rows(spark, [("2026-06-01", 1.0002), ("2026-06-02", 1.0003)], code="EUR"))
        .unionByName(rates_rows(spark, [("2026-06-01", None), ("2026-06-02", 5)], code="GBP"))
        .unionByName(rates_rows(spark, [("2027-01-01", 9)], code="CHF"))
    )
    got = {
        (r.currency_code, str(r.week_start_date)): (
            str(r.week_end_date), r.open_rate, r.close_rate, r.min_rate, r.max_rate, r.avg_rate, r.days_count
        )
        for r in marts.weekly_rates(rates, RUN).collect()
    }

    def d(x):
        return D(x).quantize(D("0.0001"))

    assert got == {
        ("USD", "2026-06-01"): ("2026-06-07", d("80"), d("81"), d("79"), d("82.5"), d("80.625"), 4),
        ("USD", "2026-06-08"): ("2026-06-14", d("83"), d("83"), d("83"), d("83"), d("83"), 1),
        ("EUR", "2026-06-01"): ("2026-06-07", d("1.0002"), d("1.0003"), d("1.0002"), d("1.0003"), d("1.0002"), 2),
        ("GBP", "2026-06-01"): ("2026-06-07", d("5"), d("5"), d("5"), d("5"), d("5"), 2),
        ("CHF", "2026-12-28"): ("2027-01-03", d("9"), d("9"), d("9"), d("9"), d("9"), 1),
    }


def volatility_series():
    start = dt.date(2026, 6, 1)
    series = [(str(start), 100)]
    for i in range(1, 31):
        series.append((str(start + dt.timedelta(days=i)), 110 if i % 2 == 1 else 111))
    series.append(("2026-07-02", 120))
    return series


def _check(row, pct, abs_, mean, vol, z, flag, mean_ret=None):
    assert row.daily_return_pct == D(pct)
    assert row.daily_return_abs == D(abs_)
    assert row.rolling_avg_30d == pytest.approx(mean, abs=1e-6)
    assert row.rolling_volatility_30d == pytest.approx(vol, abs=1e-6)
    assert row.z_score == pytest.approx(z, abs=1e-6)
    assert row.is_anomaly is flag
    if mean_ret is not None:
        assert row.rolling_avg_return_30d == pytest.approx(mean_ret, abs=1e-6)


def test_volatility_cases(spark):
    rates = rates_rows(spark, volatility_series())
    full = {str(r.rate_date): r for r in marts.volatility(rates, RUN).collect()}
    _check(full["2026-06-30"], "-0.91", "-1", 110.133333, 2.030636, -0.615571, False, 0.34)
    _check(full["2026-07-01"], "0.90", "1", 110.5, 1.999034, 0.270797, False, 0.358667)
    _check(full["2026-07-02"], "8.10", "9", 110.833333, 1.700360, 4.590008, True, 0.295333)
    inc = {str(r.rate_date): r for r in marts.volatility_increment(rates, "2026-07-02", RUN).collect()}
    assert set(inc) == {"2026-07-01", "2026-07-02"}
    _check(inc["2026-07-01"], "0.90", "1", 110.5, 0.904462, 0.966092, False, 0.026207)
    _check(inc["2026-07-02"], "8.10", "9", 110.833333, 1.700360, 4.590008, True, 0.295333)
    level = marts.volatility_level(rates, "2026-07-02", RUN).collect()
    assert len(level) == 1
    _check(level[0], "8.10", "9", 110.833333, 1.725653, 5.311997, True)


def test_volatility_gaps_and_flat_windows(spark):
    series = volatility_series()
    without_15 = [p for p in series if p[0] != "2026-06-15"]
    rates = rates_rows(spark, without_15)
    assert [str(r.rate_date) for r in marts.volatility_increment(rates, "2026-07-02", RUN).collect()] == ["2026-07-02"]
    assert marts.volatility_level(rates, "2026-07-02", RUN).count() == 0
    without_16 = [p for p in without_15 if p[0] != "2026-06-16"]
    assert marts.volatility_increment(rates_rows(spark, without_16), "2026-07-02", RUN).count() == 0
    # truncated returns move in steps of 0.01
    pair = marts.daily_returns(rates_rows(spark, [("2026-06-01", "80.0000"), ("2026-06-02", "79.9999")])).collect()
    assert {str(r.rate_date): r.daily_return_pct for r in pair}["2026-06-02"] == D("-0.0100")
    # 29 rows give no output; 30 equal rates give one row with zero volatility and NULL z and flag
    flat = [(str(dt.date(2026, 6, 1) + dt.timedelta(days=i)), 50) for i in range(30)]
    assert marts.volatility(rates_rows(spark, flat[:29]), RUN).count() == 0
    (row,) = marts.volatility(rates_rows(spark, flat), RUN).collect()
    assert row.rolling_volatility_30d == 0 and row.z_score is None and row.is_anomaly is None


def test_zero_previous_rate_gives_null_returns(spark):
    df = marts.daily_returns(rates_rows(spark, [("2026-06-01", 0), ("2026-06-02", 5), ("2026-06-03", None), ("2026-06-04", 6)]))
    got = {str(r.rate_date): (r.daily_return_pct, r.gap_days) for r in df.collect()}
    assert got == {
        "2026-06-01": (None, None),
        "2026-06-02": (None, 1),
        "2026-06-03": (None, 1),
        "2026-06-04": (None, 1),
    }


def test_empty_feed_day_clears_rates(spark):
    """A passing feed-day without kept rows empties that day; other days stay."""
    from fxmart import session

    work = session.work_dir(spark, "empty_day")
    target = f"{work}/rates"
    first = raw_rows(spark, [(1, "2026-06-01", "USD", "1", "80,0000"), (1, "2026-06-02", "USD", "1", "81,0000")])
    load.load_rates(spark, target, first, f"{work}/a", RUN)
    again = raw_rows(spark, [(1, "2026-06-01", "AUD", "1", "1,0000")])
    load.load_rates(spark, target, again, f"{work}/b", RUN)
    assert [str(r.rate_date) for r in load.read_rates(spark, target).collect()] == ["2026-06-02"]
    # the month itself can be emptied too
    gone = raw_rows(spark, [(1, "2026-06-02", "AUD", "1", "1,0000")])
    load.load_rates(spark, target, gone, f"{work}/c", RUN)
    assert load.read_rates(spark, target).count() == 0


def test_running_sums_equal_sliding_frames(spark, sf001):
    """The mart's statistics equal plain sliding-frame aggregates."""
    from pyspark.sql import functions as F

    from fxmart.operators import windows
    from fxmart.sources.tables import read_table

    rates = read_table(spark, sf001, "rates")
    plain = windows.with_returns(rates.select("feed_id", "char_code", "rate_date", "rate_per_unit")).select(
        "feed_id",
        F.col("char_code").alias("currency_code"),
        "rate_date",
        windows.rolling_count().alias("n"),
        windows.rolling_avg("rate_per_unit").alias("avg_rate"),
        windows.rolling_volatility("daily_return_pct").alias("vol"),
        windows.rolling_avg("daily_return_pct").alias("avg_ret"),
    ).where(F.col("n") == 30)
    fast = windows.volatility_rows(rates)
    joined = fast.join(plain, ["feed_id", "currency_code", "rate_date"], "full").collect()
    assert joined and all(r.n == 30 for r in joined)
    for r in joined:
        for a, b in ((r.rolling_avg_30d, r.avg_rate), (r.rolling_volatility_30d, r.vol), (r.rolling_avg_return_30d, r.avg_ret)):
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    """The command-line entry writes a job's result as Parquet."""
    from fxmart.__main__ import JOBS, main

    assert "refresh_marts" in JOBS
    out = tmp_path / "weekly"
    assert main(["weekly_rates_for", "--root", sf001, "--arg", "day=2024-06-26", "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == marts.weekly_rates_for_job(spark, sf001).count()


def test_rows_a_change_reaches(spark):
    """Changed days reach their own row and the 30 rows after it in each series of the feed."""
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    rows = spark.createDataFrame(
        [(1, code, d) for code in ("USD", "EUR") for d in days if not (code == "EUR" and d == days[60])],
        "feed_id long, char_code string, rate_date date",
    )
    # day 10 changed, and day 60 changed with EUR removed on it
    changed = spark.createDataFrame([(1, days[10]), (1, days[60])], "feed_id long, rate_date date")
    got = {(r.char_code, r.rate_date) for r in load.affected_rows(rows, changed, 31).collect()}
    want = {("USD", d) for d in days[10:41] + days[60:80]}
    eur = [d for d in days if d != days[60]]
    want |= {("EUR", d) for d in eur[10:41]}
    want |= {("EUR", d) for d in eur[eur.index(days[61]):][:31]}
    assert got == want
