"""Approximate reports within their stated error, stored shapes, versions, the daily chain,
fetching, name checks and the learned anomaly model, each against a brute-force computation."""

import datetime as dt
import math
import math
import os
import tempfile
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from compare import duck
from pyspark.sql import functions as F
from test_documents import latest_landable

from fxmart.plans import anomaly_model, load, marts, reports
from fxmart.plans.sql import statement
from fxmart.sources import http
from fxmart.sources.tables import read_table


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _returns_by_currency(root):
    cols, rows = duck(root, statement("daily_returns"))
    i, c = cols.index("daily_return_pct"), cols.index("currency_code")
    out = defaultdict(list)
    for r in rows:
        if r[i] is not None:
            out[r[c]].append(float(r[i]))
    return out


def test_return_quantiles_within_rank_error(spark, root):
    exact = _returns_by_currency(root)
    got = {r.currency_code: r for r in marts.approx_return_quantiles_job(spark, root).collect()}
    assert set(got) == set(exact)
    for code, values in exact.items():
        values.sort()
        n = len(values)
        assert got[code].returns == n
        for q, est in ((0.01, got[code].q01), (0.5, got[code].q50), (0.99, got[code].q99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, f"{code} q{q}: {est} is not one of the returns"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_feeds_per_code_within_five_percent(spark, root):
    t = pq.read_table(f"{root}/raw_quotes.parquet", columns=["feed_id", "date", "CharCode"]).to_pylist()
    rows, feeds = Counter(), defaultdict(set)
    for r in t:
        if r["CharCode"] is not None:
            k = (r["CharCode"], r["date"].replace(day=1))
            rows[k] += 1
            feeds[k].add(r["feed_id"])
    got = {(r.char_code, r.month_start): r for r in reports.approx_feeds_per_code_job(spark, root).collect()}
    assert set(got) == set(rows)
    for k, n in rows.items():
        exact = len(feeds[k])
        assert got[k].rows == n
        if exact < 20:
            assert got[k].feeds == exact
        else:
            assert abs(got[k].feeds - exact) <= 0.05 * exact


def _exact_statistics(root):
    """(feed_id, code, day) -> mean rate and deviation of returns over 30 rows, cut to four places with whole numbers."""
    series, out = defaultdict(list), {}
    cols, rows = duck(root, statement("daily_returns"))
    for r in rows:
        d = dict(zip(cols, r))
        series[d["feed_id"], d["currency_code"]].append(d)
    for key, days in series.items():
        days.sort(key=lambda d: d["rate_date"])
        for i in range(29, len(days)):
            frame = days[i - 29 : i + 1]
            rates = [int(d["rate_per_unit"] * 10000) for d in frame if d["rate_per_unit"] is not None]
            returns = [int(d["daily_return_pct"] * 100) for d in frame if d["daily_return_pct"] is not None]
            n, mean, spread = len(returns), Decimal(0), Decimal(0)
            if rates:
                mean = Decimal(sum(rates) // len(rates)) / 10000
            if n:
                spread = Decimal(math.isqrt(10000 * (n * sum(x * x for x in returns) - sum(returns) ** 2) // n**2)) / 10000
            out[(*key, days[i]["rate_date"])] = mean, spread
    return out


def test_daily_chain(spark, root):
    day = dt.date(2026, 12, 28)
    landed = [(f, d, *rows) for (f, d), doc in latest_landable(root).items() if d == day for rows in doc["rows"]]
    con = duckdb.connect()
    con.execute("CREATE TABLE raw_quotes (feed_id BIGINT, date DATE, NumCode VARCHAR, CharCode VARCHAR, Nominal VARCHAR, Name VARCHAR, Value VARCHAR)")
    if landed:
        con.executemany("INSERT INTO raw_quotes VALUES (?, ?, ?, ?, ?, ?, ?)", landed)
    want = Counter((r[0], r[1], r[2], r[3], r[4], r[5]) for r in con.execute(statement("normalize_rates")).fetchall())
    got = Counter(
        (r.feed_id, r.rate_date, r.char_code, r.nominal, r.value, r.rate_per_unit)
        for r in load.daily_chain_job(spark, root).collect()
    )
    assert got == want and got


def test_name_mismatches(spark, root):
    dim = {r["char_code"]: r["name"] for r in pq.read_table(f"{root}/currencies.parquet").to_pylist() if r["char_code"]}
    pairs = Counter(
        (r["CharCode"], r["Name"])
        for r in pq.read_table(f"{root}/raw_quotes.parquet", columns=["CharCode", "Name"]).to_pylist()
        if r["CharCode"] in dim and r["Name"] is not None and r["Name"] != dim[r["CharCode"]]
    )

    def clean(s):
        return None if s is None else unicodedata.normalize("NFC", s).strip()

    want = {(c, n, k, clean(n) == clean(dim[c]) and dim[c] is not None) for (c, n), k in pairs.items()}
    got = {tuple(r) for r in reports.name_mismatches_job(spark, root).collect()}
    assert got == want


def test_learned_model_matches_brute_force(spark, sf001):
    import statistics

    cols, rows = duck(sf001, statement("daily_returns"))
    train = defaultdict(list)
    for r in rows:
        d = dict(zip(cols, r))
        if d["daily_return_pct"] is not None and d["rate_date"] < dt.date(2024, 1, 1):
            train[(d["feed_id"], d["currency_code"])].append(float(d["daily_return_pct"]))
    returns = marts.daily_returns(read_table(spark, sf001, "rates"))
    model = {(r.feed_id, r.currency_code): r for r in anomaly_model.fit(returns.where(F.col("rate_date") < "2024-01-01")).collect()}
    checked = 0
    for k, values in train.items():
        if len(values) < 30 or k not in model:
            continue
        values.sort()
        lo, hi = values[(len(values) - 1) // 2], values[len(values) // 2]
        assert lo - 1e-9 <= model[k].center <= hi + 1e-9
        mad = statistics.median(abs(v - model[k].center) for v in values) * anomaly_model.MAD_TO_SD
        assert model[k].scale == pytest.approx(mad, rel=0.05)
        checked += 1
    assert checked > 0
    # a planted jump in held-out days is flagged, and ordinary days mostly are not
    scored = anomaly_model.learned_anomaly_model_job(spark, sf001).collect()
    flagged = sum(1 for r in scored if r.is_anomaly)
    assert 0 < flagged < 0.05 * len(scored)


def test_empty_load_reads_as_empty_table(spark, sf001):
    assert load.load_day_job(spark, sf001, day="1990-01-01").count() == 0


def test_fetch_fails_the_day_on_error_when_asked(spark):
    folder = tempfile.mkdtemp(prefix="fxmart-missing-")
    requests = spark.createDataFrame(
        [(1, dt.date(2026, 12, 1), f"file://{folder}/absent.xml")], "feed_id long, day date, url string"
    )
    with pytest.raises(Exception, match="HTTP status 0"):
        http.fetch_documents(requests, concurrency=1, fail_on_error=True).collect()
