"""Properties on generated series: order and partitioning do not matter; OHLC bounds hold."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxmart import schemas
from fxmart.plans import marts

START = dt.date(2026, 5, 25)

# a generated series: per day offset, a rate in ticks or None (missing rate); days may be skipped
series = st.dictionaries(
    st.integers(min_value=0, max_value=70),
    st.one_of(st.none(), st.integers(min_value=1, max_value=2_000_000)),
    min_size=1,
    max_size=60,
)


def to_rows(days, feed=7, code="EUR"):
    rows = []
    for offset, ticks in days.items():
        rate = None if ticks is None else Decimal(ticks).scaleb(-4)
        rows.append((feed, START + dt.timedelta(days=offset), code, 1, rate, rate, dt.datetime(2026, 1, 1)))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=series)
def test_weekly_bounds_and_partitioning(spark, days):
    df = spark.createDataFrame(to_rows(days), schemas.RATES)
    one = sorted(marts.weekly_rates(df, "2027-01-01").drop("version").collect())
    many = sorted(marts.weekly_rates(df.repartition(5).orderBy("rate_per_unit"), "2027-01-01").drop("version").collect())
    assert one == many
    for r in one:
        if r.min_rate is not None:
            assert r.min_rate <= r.open_rate <= r.max_rate
            assert r.min_rate <= r.close_rate <= r.max_rate
            assert r.min_rate <= r.avg_rate <= r.max_rate
        assert 1 <= r.days_count <= 7


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=series)
def test_volatility_ignores_row_order(spark, days):
    df = spark.createDataFrame(to_rows(days), schemas.RATES)
    a = sorted(marts.volatility(df, "2027-01-01").collect())
    b = sorted(marts.volatility(df.repartition(3).orderBy("rate_per_unit"), "2027-01-01").collect())
    assert a == b
    assert len(a) == max(0, len(days) - 29)
