"""The daily job on tables that stay from run to run: fetch, land, check, load, marts, reports.

Each step keeps what it did in a standing table, which changes in one step. A
day's run first sends the requests that have no answer in the fetch log yet,
then works on the fetched feed-days that have no outcome yet. So a run that was stopped can simply be
started again, and running a finished day again changes nothing.

The tables, by folder name under the home folder:

* ``fetches`` -- every answer of a feed, good or bad;
* ``landing`` -- quotes as text, whole feed-days;
* ``rates`` -- typed rates;
* ``weekly``, ``volatility`` -- the marts; read volatility through ``latest_version``;
* ``unlandable`` -- fetches that could not be landed, and why;
* ``faulty_quotes`` -- the rows for which feed-days were rejected;
* ``outcomes`` -- for each feed-day, whether it was loaded, rejected or never landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.functions.quotes import BAD_NOMINAL, DUPLICATE_CODE, MALFORMED_VALUE, OVERFLOW, UNKNOWN_CODE
from fxmart.operators import quality
from fxmart.operators.standing import StandingTable
from fxmart.operators.storage import sized_keys
from fxmart.plans import documents, load, marts
from fxmart.sources import xml
from fxmart.sources.tables import read_table, table_path

FEED_DAY = ["feed_id", "date"]

# The reason given for a rejected feed-day is the first of these that it shows.
REASONS = (MALFORMED_VALUE, OVERFLOW, BAD_NOMINAL, DUPLICATE_CODE, UNKNOWN_CODE)


@dataclass(frozen=True)
class DailyTables:
    """The standing tables under ``home``."""

    fetches: StandingTable
    landing: StandingTable
    rates: StandingTable
    weekly: StandingTable
    volatility: StandingTable
    unlandable: StandingTable
    faulty_quotes: StandingTable
    outcomes: StandingTable

    @classmethod
    def at(cls, spark: SparkSession, home: str, buckets: int = 4) -> DailyTables:
        def table(name, schema, day_col, order, buckets=buckets):
            return StandingTable(spark, f"{home}/{name}", schema, day_col, tuple(order), buckets)

        return cls(
            fetches=table("fetches", schemas.RATE_DOCS, "date", FEED_DAY),
            landing=table("landing", schemas.RAW_QUOTES, "date", FEED_DAY),
            rates=table("rates", schemas.RATES, "rate_date", load.RATES_ORDER),
            # Rebuilt whole, so small parts would not spare any work.
            weekly=table("weekly", schemas.WEEKLY, "week_start_date", marts.WEEKLY_ORDER, 1),
            volatility=table("volatility", schemas.VOLATILITY, "rate_date", marts.SERIES_ORDER, 1),
            unlandable=table("unlandable", schemas.UNLANDABLE, "date", FEED_DAY),
            faulty_quotes=table("faulty_quotes", schemas.FAULTY_QUOTES, "date", FEED_DAY),
            outcomes=table("outcomes", schemas.OUTCOMES, "date", FEED_DAY),
        )


def fetch_open(log: StandingTable, requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], day, slices: int = 1) -> None:
    """Send the requests of a day that have no answer in the fetch log, and add the answers to it.

    requests: feed_id, day and what ``fetch`` needs besides. The answers are
    logged slice by slice, so a run that is stopped loses one slice at most and
    asks no feed twice for what it has logged.
    """
    for n in range(slices):
        part = requests.where(F.pmod(F.xxhash64("feed_id"), F.lit(slices)) == n)
        answered = log.read(day, day).select("feed_id", F.col("date").alias("day")).distinct()
        log.append(fetch(part.join(answered, ["feed_id", "day"], "left_anti")))


def feed_day_outcomes(checked: load.CheckedRows, landed: DataFrame, classified: DataFrame) -> DataFrame:
    """One row for each feed-day landed or fetched: outcome, reason and rows_loaded.

    landed: the landed feed-days that were checked. classified: fetches with their ``error``.
    All sides have a row for each feed-day, so they are merged and never broadcast.
    """
    first = F.array_min(F.transform(F.collect_set("reason"), lambda r: F.array_position(F.array(*map(F.lit, REASONS)), r)))
    rejected = checked.rejected.groupBy(*FEED_DAY).agg(F.get(F.array(*map(F.lit, REASONS)), first - 1).alias("reason"))
    rows = checked.counts.select(*FEED_DAY, quality.code_rows().alias("rows"))
    landed = landed.join(rejected.hint("merge"), FEED_DAY, "left").join(rows.hint("merge"), FEED_DAY, "left")
    loaded = F.col("reason").isNull()
    landed = landed.select(
        *FEED_DAY, F.when(loaded, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"), "reason",
        F.when(loaded, F.coalesce("rows", F.lit(0))).otherwise(F.lit(0)).alias("rows_loaded"),
    )
    latest = classified.groupBy(*FEED_DAY).agg(F.max_by("error", F.struct("fetched_at", "doc_id")).alias("reason"))
    missing = latest.join(landed.select(*FEED_DAY).hint("merge"), FEED_DAY, "left_anti")
    missing = missing.select(*FEED_DAY, F.lit("not_landed").alias("outcome"), "reason", F.lit(0).cast("long").alias("rows_loaded"))
    return landed.unionByName(missing)


@dataclass(frozen=True)
class Load:
    """What a load did, as far as the reports on it need."""

    parsed: DataFrame
    landed: DataFrame
    checked: load.CheckedRows
    work: str


def load_documents(tables: DailyTables, docs: DataFrame, currencies: DataFrame, at=None, all_landed: bool = False) -> Load:
    """Land fetched documents and load their feed-days into rates.

    With ``all_landed`` every feed-day in the landing table is loaded, not only those of the documents.
    """
    spark = tables.rates.spark
    work = session.work_dir(spark, "load_documents")
    xml.with_parsed(docs).drop("xml").write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    documents.latest_of(parsed.where(F.col("error").isNull())).write.parquet(f"{work}/chosen")
    chosen = spark.read.parquet(f"{work}/chosen")
    tables.landing.replace_keys(documents.landed_rows(chosen, session.stamp(at)), chosen.select(*FEED_DAY))

    landed = tables.landing.read()
    if not all_landed:
        first, last = parsed.agg(F.min("date"), F.max("date")).first()
        landed = tables.landing.read(first, last).join(sized_keys(chosen.select(*FEED_DAY)), FEED_DAY, "left_semi")
    checked = load.check_landed(spark, landed, work, at, currencies)
    tables.rates.replace_keys(checked.rows, checked.replaced)
    return Load(parsed, landed, checked, work)


def report_load(tables: DailyTables, done: Load) -> None:
    """Keep what became of every feed-day, the rows that stopped some, and the fetches that could not be landed."""
    outcomes = feed_day_outcomes(done.checked, done.landed.select(*FEED_DAY).distinct(), done.parsed)
    outcomes.write.parquet(f"{done.work}/outcomes")
    outcomes = tables.rates.spark.read.parquet(f"{done.work}/outcomes")
    errors = done.parsed.where(F.col("error").isNotNull()).select("doc_id", *FEED_DAY, "http_status", "error")
    tables.unlandable.replace_keys(errors, done.parsed.select(*FEED_DAY))
    rejected = done.landed.join(sized_keys(outcomes.where("outcome = 'rejected'").select(*FEED_DAY)), FEED_DAY, "left_semi")
    tables.faulty_quotes.replace_keys(quality.quarantine(rejected, unlisted=done.checked.unlisted), outcomes.select(*FEED_DAY))
    # Last, since an outcome says that a feed-day is done.
    tables.outcomes.replace_keys(outcomes, outcomes.select(*FEED_DAY))


def refresh_marts(tables: DailyTables, day: dt.date, at=None) -> None:
    """Rebuild the weekly mart and append the day's increment to the volatility mart, which the first run builds."""
    tables.weekly.overwrite(marts.weekly_rates(tables.rates.read(), at))
    if tables.volatility.version().number == 0:
        tables.volatility.overwrite(marts.volatility(tables.rates.read(), at))
    else:
        tables.volatility.append(marts.volatility_increment(tables.rates.read(day - dt.timedelta(days=30), day), day, at))


def run_day(
    tables: DailyTables,
    day: dt.date,
    requests: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    currencies: DataFrame,
    at=None,
    slices: int = 1,
) -> bool:
    """Run the daily job for one day, or what is left of it; False if nothing was left.

    requests, fetch and slices: see ``fetch_open``. ``fetch`` is, for example, ``sources.http.fetch_documents``.
    """
    fetch_open(tables.fetches, requests, fetch, day, slices)
    docs = tables.fetches.read(day, day).join(tables.outcomes.read(day, day), FEED_DAY, "left_anti")
    if docs.isEmpty():
        return False
    done = load_documents(tables, docs, currencies, at)
    refresh_marts(tables, day, at)
    report_load(tables, done)
    return True


def start_tables(spark: SparkSession, root: str, home: str) -> DailyTables:
    """Standing tables under ``home`` that begin with the landed quotes and rates under ``root``, without a copy."""
    tables = DailyTables.at(spark, home)
    tables.landing.start_from(table_path(root, "raw_quotes"))
    tables.rates.start_from(table_path(root, "rates"))
    return tables


def daily_runs_job(spark: SparkSession, root: str, start="2026-12-25", end="2026-12-31", at=None, home: str | None = None) -> DataFrame:
    """Run the daily job for each day from ``start`` to ``end`` on standing tables and return the rates table.

    The saved answers in ``rate_docs`` stand for the feeds.
    """
    tables = start_tables(spark, root, home or session.work_dir(spark, "daily_runs"))
    saved, currencies = read_table(spark, root, "rate_docs"), read_table(spark, root, "currencies")
    day, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    while day <= last:
        answers = saved.where(F.col("date") == F.lit(day))
        requests = answers.select("feed_id", F.col("date").alias("day")).distinct()
        run_day(tables, day, requests, lambda r, a=answers: a.join(r, [a.feed_id == r.feed_id, a.date == r.day], "left_semi"), currencies, at)
        day += dt.timedelta(days=1)
    return tables.rates.read()


def load_report_job(spark: SparkSession, root: str, at=None, home: str | None = None) -> DataFrame:
    """Load everything fetched and landed into rates, and tell for each feed-day what became of it and why."""
    tables = start_tables(spark, root, home or session.work_dir(spark, "load_report"))
    done = load_documents(tables, read_table(spark, root, "rate_docs"), read_table(spark, root, "currencies"), at, all_landed=True)
    report_load(tables, done)
    return tables.outcomes.read()
