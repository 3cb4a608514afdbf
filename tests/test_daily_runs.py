"""Daily runs on standing tables, and the report on what became of every feed-day."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_documents import classify, latest_landable

from fxmart.operators.windows import latest_version
from fxmart.plans import daily, load, marts
from fxmart.schemas import RAW_QUOTES, VOLATILITY_KEY
from fxmart.sources import http
from fxmart.sources.tables import read_table

START, END = dt.date(2026, 12, 28), dt.date(2026, 12, 30)


def rates_of(df):
    return {(r.feed_id, r.rate_date, r.char_code): (r.nominal, r.value, r.rate_per_unit) for r in df.collect()}


def test_runs_equal_one_load_and_can_be_repeated(spark, sf001, tmp_path, monkeypatch):
    home = str(tmp_path / "runs")
    refresh, calls = daily.refresh_marts, []

    def stop_once(*args):
        calls.append(args[1])
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        refresh(*args)

    monkeypatch.setattr(daily, "refresh_marts", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        daily.daily_runs_job(spark, sf001, START, END, home=home)
    rates = rates_of(daily.daily_runs_job(spark, sf001, START, END, home=home))
    assert len(calls) == 4  # the stopped day was taken up again, the finished one was not

    once = daily.start_tables(spark, sf001, str(tmp_path / "once"))
    docs = read_table(spark, sf001, "rate_docs").where(F.col("date").between(START, END))
    daily.load_documents(once, docs, read_table(spark, sf001, "currencies"))
    assert rates == rates_of(once.rates.read())
    assert len(rates) > read_table(spark, sf001, "rates").count()

    tables = daily.DailyTables.at(spark, home)
    versions = [getattr(tables, name).version() for name in vars(tables)]
    daily.daily_runs_job(spark, sf001, START, END, home=home)
    assert versions == [getattr(tables, name).version() for name in vars(tables)]

    weekly = marts.weekly_rates(tables.rates.read()).drop("version")
    assert tables.weekly.read().drop("version").exceptAll(weekly).isEmpty()
    assert tables.weekly.read().count() == weekly.count()
    increment = marts.volatility_increment(tables.rates.read(), END).drop("version")
    assert increment.exceptAll(latest_version(tables.volatility.read(), VOLATILITY_KEY).drop("version")).isEmpty()


def faults(rows, listed):
    """The reasons for which a landed feed-day fails, by the rule for each."""
    kept = [r for r in rows if r["CharCode"] in ("USD", "EUR", "GBP", "CNY", "JPY", "CHF", "HKD", "TRY")]
    for r in kept:
        value = None if r["Value"] is None else r["Value"].replace(",", ".")
        if value is not None:
            digits = value.lstrip("+-") if value[:1] in "+-" and value[1:2] not in "+-" else value
            if not all(part.isascii() and part.isdigit() for part in digits.split(".", 1)):
                yield 0
            elif float(digits) > 999999.9999:
                yield 1
        if r["Nominal"] is not None and (not r["Nominal"].isdigit() or int(r["Nominal"]) == 0):
            yield 2
        if r["CharCode"] not in listed:
            yield 4
    if any(n > 1 for n in Counter(r["CharCode"] for r in kept).values()):
        yield 3


@pytest.mark.parametrize("dataset,missing", [("sf001", None), ("odd", "CHF")])
def test_report_on_every_feed_day(spark, request, tmp_path, monkeypatch, dataset, missing):
    root = request.getfixturevalue(dataset)
    currencies = read_table(spark, root, "currencies").where(~F.col("char_code").eqNullSafe(F.lit(missing)))
    monkeypatch.setattr(daily, "read_table", lambda s, r, name: currencies if name == "currencies" else read_table(s, r, name))
    home = str(tmp_path / "report")
    found = {(r.feed_id, r.date): (r.outcome, r.reason, r.rows_loaded) for r in daily.load_report_job(spark, root, home=home).collect()}

    landed = defaultdict(list)
    for r in pq.read_table(f"{root}/raw_quotes.parquet").to_pylist():
        landed[(r["feed_id"], r["date"])].append(r)
    for key, doc in latest_landable(root).items():
        landed[key] = [dict(zip(["NumCode", "CharCode", "Nominal", "Name", "Value"], row)) for row in doc["rows"]]
    listed = {r.char_code for r in currencies.collect()}
    reasons = ["malformed_value", "overflow", "bad_nominal", "duplicate_code", "unknown_code"]
    expected = {}
    for key, rows in landed.items():
        wrong = min(faults(rows, listed), default=None)
        kept = sum(r["CharCode"] in ("USD", "EUR", "GBP", "CNY", "JPY", "CHF", "HKD", "TRY") for r in rows)
        expected[key] = ("loaded", None, kept) if wrong is None else ("rejected", reasons[wrong], 0)
    latest = {}
    for d in pq.read_table(f"{root}/rate_docs.parquet").to_pylist():
        key = (d["feed_id"], d["date"])
        if key not in landed and (key not in latest or (d["fetched_at"], d["doc_id"]) > (latest[key]["fetched_at"], latest[key]["doc_id"])):
            latest[key] = d
    expected |= {key: ("not_landed", classify(d)[0], 0) for key, d in latest.items()}
    assert found == expected

    tables = daily.DailyTables.at(spark, home)
    rejected = {key for key, (outcome, *_) in expected.items() if outcome == "rejected"}
    assert {(r.feed_id, r.date) for r in tables.faulty_quotes.read().collect()} == rejected
    assert {r.doc_id for r in tables.unlandable.read().collect()} == {
        d["doc_id"] for d in pq.read_table(f"{root}/rate_docs.parquet").to_pylist() if classify(d)[0]
    }
    loaded = Counter((r.feed_id, r.rate_date) for r in tables.rates.read().collect())
    assert all(loaded[key] == n for key, (outcome, _, n) in expected.items() if outcome == "loaded")


def test_fetch_resumes_where_it_stopped(spark, tmp_path):
    """Requests go to files made up for the test; a stop half-way costs no second request for what was logged."""
    day = dt.date(2026, 12, 28)
    for feed in range(12):
        (tmp_path / f"{feed}.xml").write_text(f"<ValCurs><Valute><CharCode>USD</CharCode><Value>{feed}</Value></Valute></ValCurs>")
    requests = spark.createDataFrame([(f, day, f"file://{tmp_path}/{f}.xml") for f in range(12)], "feed_id long, day date, url string")
    log, asked = daily.DailyTables.at(spark, str(tmp_path / "home")).fetches, []

    def fetch(part, stop_after=None):
        if stop_after is not None and len(asked) == stop_after:
            raise KeyboardInterrupt
        asked.append([r.feed_id for r in part.collect()])
        return http.fetch_documents(part, fail_on_error=False)

    with pytest.raises(KeyboardInterrupt):
        daily.fetch_open(log, requests, lambda part: fetch(part, 2), day, slices=4)
    assert 0 < log.read().count() < 12
    daily.fetch_open(log, requests, fetch, day, slices=4)
    assert sorted(f for part in asked for f in part) == list(range(12))
    assert sorted(r.feed_id for r in log.read().collect()) == list(range(12))


def test_report_does_not_broadcast_feed_days(spark, tmp_path):
    """The report joins tables that have a row for every feed-day; they are small on disk only."""
    quote = (1, START, "840", "USD", "1", "US Dollar", "75,5", dt.datetime(2026, 12, 28, 9))
    spark.createDataFrame([quote], RAW_QUOTES).write.parquet(str(tmp_path / "landed"))
    landed = spark.read.parquet(str(tmp_path / "landed"))
    fetches = spark.createDataFrame([(1, 2, START, quote[-1], "failed")], "doc_id long, feed_id long, date date, fetched_at timestamp, error string")
    checked = load.check_landed(spark, landed, str(tmp_path / "work"))
    report = daily.feed_day_outcomes(checked, landed.select("feed_id", "date").distinct(), fetches)
    assert "BroadcastHashJoin" not in report._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in report.collect()} == {(1, START, "loaded", None, 1), (2, START, "not_landed", "failed", 0)}
