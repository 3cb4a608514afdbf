"""Loading landed quotes into rates and keeping the marts equal to a full rebuild.

The flow of one load:

1. flag every kept-currency row of the landing table (value and nominal
   problems) and count problems and codes per feed-day -- a pre-aggregated
   shuffle; the counts are written once and give both the failing feed-days
   and the report of rejected ones;
2. keep the rows of the other feed-days with an anti join against the few
   failing ones, so the rows themselves need not be shuffled;
3. validate the rows to be written (keys unique and non-NULL);
4. replace whole feed-days in ``rates``: every landed feed-day without a
   problem, including those with no kept rows, which empties that day;
5. refresh the marts: the weekly mart is rewritten; for the volatility mart
   a lookback window of rates partitions gives each series its 30 rows of
   context, each changed feed is recomputed from its first changed day, and
   only the changed rows and the 30 after each change are rewritten, so the
   mart equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.functions.quotes import KEPT_CODES, parse_nominal, parse_value, rate_per_unit
from fxmart.operators import quality, storage
from fxmart.plans import documents, marts
from fxmart.sources.tables import read_table

RATES_ORDER = ["feed_id", "rate_date", "char_code"]
LANDING_ORDER = ["feed_id", "date"]


# ------------------------------------------------------------------ normalise


def typed_rates(rows: DataFrame, at=None, keep=()) -> DataFrame:
    """Typed rates rows from kept landing rows of passing feed-days, with the columns in ``keep`` as they are."""
    value, nominal = parse_value("Value"), parse_nominal("Nominal")
    return rows.select(
        "feed_id",
        F.col("date").alias("rate_date"),
        F.col("CharCode").alias("char_code"),
        nominal.alias("nominal"),
        value.alias("value"),
        rate_per_unit(value, nominal).alias("rate_per_unit"),
        session.stamp(at).alias("loaded_at"),
        *keep,
    )


def normalize_rates(raw: DataFrame, at=None, codes=KEPT_CODES) -> DataFrame:
    """Landed all-string quotes to typed rates; feed-days with a problem give no rows.

    Problems and codes are counted per feed-day in a pre-aggregated shuffle;
    the kept rows only meet the (few) failing feed-days in an anti join.
    """
    flagged = quality.flag_kept(raw, codes)
    failing = quality.failing_days(quality.day_counts(flagged, codes))
    return typed_rates(quality.passing_rows(flagged, failing), at)


def normalize_rates_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Typed rates of the passing feed-days of ``raw_quotes``."""
    return normalize_rates(read_table(spark, root, "raw_quotes"), at)


# ----------------------------------------------------------------------- load


@dataclass
class LoadResult:
    """What a load writes: the replaced feed-days and the rejected ones with reasons."""

    replaced: DataFrame
    rejected: DataFrame


@dataclass
class CheckedRows(LoadResult):
    """Rows that may be loaded, and the counts per feed-day that decided it."""

    rows: DataFrame
    counts: DataFrame
    unlisted: list[str]


def check_landed(spark: SparkSession, raw: DataFrame, work: str, at=None, currencies: DataFrame | None = None) -> CheckedRows:
    """Check every landed feed-day of ``raw`` before anything is loaded.

    A feed-day fails as a whole for a bad value or nominal, a repeated code or, with
    ``currencies``, a code missing there. Scratch tables go to ``work``, a fresh folder.
    """
    unlisted = [] if currencies is None else quality.unlisted_codes(currencies)
    flagged = quality.flag_kept(raw)
    quality.day_counts(flagged).write.parquet(f"{work}/day_counts")
    counts = spark.read.parquet(f"{work}/day_counts")
    quality.failing_days(counts, unlisted=unlisted).write.parquet(f"{work}/failing")
    failing = storage.sized_keys(spark.read.parquet(f"{work}/failing"))
    days = raw.select("feed_id", "date").distinct()
    replaced = days.join(failing, ["feed_id", "date"], "left_anti").select("feed_id", F.col("date").alias("rate_date"))
    replaced.write.parquet(f"{work}/replaced")
    return CheckedRows(
        replaced=spark.read.parquet(f"{work}/replaced"),
        rejected=quality.rejected_from_counts(counts, unlisted),
        rows=typed_rates(quality.passing_rows(flagged, failing), at),
        counts=counts,
        unlisted=unlisted,
    )


def validate_rates(rows: DataFrame) -> None:
    """Refuse rows that would break the rates keys (repeated or NULL keys)."""
    key = ["feed_id", "rate_date", "char_code"]
    counted = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    bad = (F.col("rows") > 1) | F.col("feed_id").isNull() | F.col("rate_date").isNull() | F.col("char_code").isNull()
    violations = counted.where(bad)
    if not violations.isEmpty():
        sample = [r.asDict() for r in violations.limit(5).collect()]
        raise ValueError(f"rates rows violate the table's keys, nothing written: {sample}")


def load_rates(
    spark: SparkSession,
    target: str,
    raw: DataFrame,
    work: str,
    at=None,
    currencies: DataFrame | None = None,
) -> LoadResult:
    """Load every landed feed-day of ``raw`` into the rates table at ``target``.

    Passing feed-days replace all their rates rows; failing ones are reported
    and leave ``rates`` as it was. Rerunning with the same input writes the
    same rows. Scratch tables go to a new folder under ``work``.
    """
    work = session.fresh_dir(work, "load")
    checked = check_landed(spark, raw, work, at, currencies)
    validate_rates(checked.rows)
    storage.replace_keys(
        spark, target, schemas.RATES, "rate_date", RATES_ORDER, checked.rows, checked.replaced, f"{work}/stage"
    )
    checked.rejected.write.parquet(f"{work}/rejected")
    return LoadResult(replaced=checked.replaced, rejected=spark.read.parquet(f"{work}/rejected"))


def read_rates(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a stored rates table, optionally for days ``start`` to ``end``."""
    return storage.read_table(spark, path, schemas.RATES, "rate_date", start, end)


def copy_rates(spark: SparkSession, root: str, path: str) -> None:
    """Start a writable rates table at ``path`` from the rates table under ``root``."""
    storage.write_table(read_table(spark, root, "rates"), path, schemas.RATES, "rate_date", RATES_ORDER)


def rates_upsert_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Load every landed feed-day into a copy of rates and return the whole table."""
    work = session.work_dir(spark, "rates_upsert")
    copy_rates(spark, root, f"{work}/rates")
    load_rates(spark, f"{work}/rates", read_table(spark, root, "raw_quotes"), work, at)
    return read_rates(spark, f"{work}/rates")


def load_day_job(spark: SparkSession, root: str, day="2025-03-12", at=None) -> DataFrame:
    """The daily load: one requested day of all feeds into rates; returns the day's rows."""
    work = session.work_dir(spark, "load_day")
    raw = read_table(spark, root, "raw_quotes").where(F.col("date") == F.lit(day).cast("date"))
    load_rates(spark, f"{work}/rates", raw, work, at)
    return read_rates(spark, f"{work}/rates", day, day)


# -------------------------------------------------------------- mart refresh


def with_affected(rows: DataFrame, changed: DataFrame, reach: int) -> DataFrame:
    """Add ``affected``: whether a change of the ``changed`` feed-days can affect the row.

    A changed feed-day alters its own row (or removes it) and, through the
    previous-row return and the trailing frames, the ``reach - 1`` rows after
    it in each series of that feed. Each row gets its feed's last change up to its
    day; where that lies after the row before it, the rows that follow are affected.
    The rows are dealt out by feed once, which serves the windows over its series too.
    """
    marks = changed.select("feed_id", "rate_date", F.lit(True).alias("_mark"))
    points = rows.withColumn("_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    feed, series = (Window.partitionBy(*by).orderBy("rate_date") for by in (["feed_id"], ["feed_id", "char_code"]))
    change, before = F.col("_change"), F.col("_before")
    points = points.withColumn("_change", F.max(F.when(F.col("_mark"), F.col("rate_date"))).over(feed)).where(~F.col("_mark"))
    points = points.withColumn("_before", F.lag("rate_date").over(series)).withColumn("_place", F.rank().over(series))
    # A changed day without a row of its own reaches as many rows after it, but not one more.
    last = F.col("_place") + (reach - 1) - (change < F.col("rate_date")).cast("int")
    points = points.withColumn("_last", F.when(before.isNull() | (change > before), last))
    affected = F.coalesce(F.col("_place") <= F.max("_last").over(series), F.lit(False))
    return points.select(*rows.columns, affected.alias("affected"))


def affected_rows(rows: DataFrame, changed: DataFrame, reach: int) -> DataFrame:
    """(feed_id, char_code, rate_date) of the rows a change can affect, see ``with_affected``."""
    return with_affected(rows, changed, reach).where("affected").select("feed_id", "char_code", "rate_date")


def rows_after(rows: DataFrame, marks: DataFrame, reach: int) -> DataFrame:
    """Keys of the rows on each marked day and the ``reach - 1`` rows after it; marks: (feed_id, char_code, rate_date).

    A marked day may lack a row of its own; the rows after it are the same number then.
    """
    markers = marks.select("feed_id", "char_code", "rate_date", F.lit(1).alias("marker"))
    points = rows.select("feed_id", "char_code", "rate_date", F.lit(0).alias("marker")).unionByName(markers)
    w = Window.partitionBy("feed_id", "char_code").orderBy(F.col("rate_date"), F.col("marker").desc())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has_row = F.coalesce(F.lead("rate_date").over(w) == F.col("rate_date"), F.lit(False)).cast("int")
    points = points.withColumn("seen", F.sum(1 - F.col("marker")).over(so_far)).withColumn("has_row", has_row)
    last = F.when(F.col("marker") == 1, F.col("seen") + F.col("has_row") + (reach - 1))
    points = points.withColumn("last", F.last(last, ignorenulls=True).over(so_far))
    return points.where((F.col("marker") == 0) & (F.col("seen") <= F.col("last"))).select("feed_id", "char_code", "rate_date")


def _context_rows(spark: SparkSession, rates_path: str, since: DataFrame, first_change, n: int):
    """Rates of changed feeds from a lookback window that holds ``n`` rows of context per series.

    Only months from the lookback start on are read (partition pruning). The
    window starts three months before the first change and doubles while a
    series has fewer than ``n`` rows before its feed's first changed day yet
    still has older rows, so a daily refresh reads a few months, not the
    whole history.
    """
    lookback = 92
    while True:
        start = first_change - dt.timedelta(days=lookback)
        series = read_rates(spark, rates_path, start=start).join(since, "feed_id")
        before = series.where(F.col("rate_date") < F.col("since"))
        have = before.groupBy("feed_id", "char_code").agg(F.count(F.lit(1)).alias("n"))
        short = series.select("feed_id", "char_code").distinct().join(have, ["feed_id", "char_code"], "left").where(
            F.coalesce(F.col("n"), F.lit(0)) < n
        )
        older = read_rates(spark, rates_path, end=start - dt.timedelta(days=1)).join(
            short, ["feed_id", "char_code"], "left_semi"
        )
        if older.isEmpty():
            return series
        lookback *= 2


def refresh_volatility(
    spark: SparkSession,
    mart_path: str,
    rates_path: str,
    changed: DataFrame,
    work: str,
    at=None,
    n: int = 30,
) -> None:
    """Bring the volatility mart at ``mart_path`` up to date after ``changed`` feed-days
    of the rates table at ``rates_path``.

    ``changed`` holds (feed_id, rate_date) of replaced feed-days. Only rows a
    change can affect are rewritten: the changed row and the ``n`` rows after
    it in each series of the feed (its return moves the next row's return,
    and the frames of the ``n - 1`` rows after that). They are recomputed from
    each feed's first changed day on, with the ``n`` rows before that day of
    each series as context, and replace the mart's rows of the same keys,
    together with mart rows of removed quotes. Every other row cannot change,
    so the mart equals a full rebuild, and a correction of an old day
    rewrites only the months it reaches. Scratch tables go to a new folder
    under ``work``.
    """
    work = session.fresh_dir(work, "volatility")
    since_path = f"{work}/since"
    changed.groupBy("feed_id").agg(F.min("rate_date").alias("since")).write.parquet(since_path)
    since = spark.read.parquet(since_path)
    first_change = since.agg(F.min("since")).first()[0]
    if first_change is None:
        return
    series = _context_rows(spark, rates_path, since, first_change, n)
    before = Window.partitionBy("feed_id", "char_code").orderBy(F.col("rate_date").desc())
    context = (
        series.where(F.col("rate_date") < F.col("since"))
        .withColumn("back", F.row_number().over(before))
        .where(F.col("back") <= n)
        .drop("back")
    )
    zone = series.where(F.col("rate_date") >= F.col("since"))
    # the rows the refresh works on, read from rates once
    input_path = f"{work}/volatility_input"
    rows = context.unionByName(zone).select("feed_id", "char_code", "rate_date", "rate_per_unit")
    with_affected(rows, changed, n + 1).write.parquet(input_path)
    rows = spark.read.parquet(input_path)
    recomputed = marts.volatility(rows, at, n, keep=["affected"]).where("affected").drop("affected")
    # written once: both the check of its keys and the new rows are read from this copy
    recomputed_path = f"{work}/volatility_rows"
    recomputed.write.parquet(recomputed_path)
    recomputed = spark.read.schema(schemas.VOLATILITY).parquet(recomputed_path)
    keys = rows.where("affected").withColumnRenamed("char_code", "currency_code").select(*schemas.VOLATILITY_KEY)
    if storage.table_exists(spark, mart_path):
        removed = (
            storage.read_table(spark, mart_path, schemas.VOLATILITY)
            .join(storage.sized_keys(changed), ["feed_id", "rate_date"], "left_semi")
            .select(*schemas.VOLATILITY_KEY)
        )
        keys = keys.unionByName(removed)
    keys_path = f"{work}/volatility_keys"
    keys.write.parquet(keys_path)
    storage.replace_keys(
        spark,
        mart_path,
        schemas.VOLATILITY,
        "rate_date",
        marts.SERIES_ORDER,
        recomputed,
        spark.read.parquet(keys_path),
        f"{work}/volatility_stage",
    )


def _refresh(spark: SparkSession, root: str, name: str, raw: DataFrame, weekly: bool, vol: bool, at=None):
    work = session.work_dir(spark, name)
    rates_path, weekly_path, vol_path = f"{work}/rates", f"{work}/weekly", f"{work}/volatility"
    copy_rates(spark, root, rates_path)
    if vol:
        marts.save_volatility(spark, marts.volatility(read_rates(spark, rates_path), at), vol_path)
    result = load_rates(spark, rates_path, raw, work, at, read_table(spark, root, "currencies"))
    updated = read_rates(spark, rates_path)
    if weekly:
        marts.save_weekly(spark, marts.weekly_rates(updated, at), weekly_path, "overwrite")
    if vol:
        refresh_volatility(spark, vol_path, rates_path, result.replaced, work, at)
    return work


def refresh_marts_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Load all landed days, rewrite the weekly mart and refresh the volatility mart."""
    work = _refresh(spark, root, "refresh_marts", read_table(spark, root, "raw_quotes"), True, True, at)
    return storage.read_table(spark, f"{work}/volatility", schemas.VOLATILITY)


def refresh_weekly_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Load all landed days and rewrite the weekly mart over the updated rates."""
    work = _refresh(spark, root, "refresh_weekly", read_table(spark, root, "raw_quotes"), True, False, at)
    return storage.read_table(spark, f"{work}/weekly", schemas.WEEKLY)


def refresh_range_job(spark: SparkSession, root: str, start="2025-01-01", end="2025-03-31", at=None) -> DataFrame:
    """Load only the landed days from ``start`` to ``end`` and refresh the volatility mart."""
    raw = read_table(spark, root, "raw_quotes")
    raw = raw.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    work = _refresh(spark, root, "refresh_range", raw, False, True, at)
    return storage.read_table(spark, f"{work}/volatility", schemas.VOLATILITY)


# -------------------------------------------------------------------- landing


def land_documents(spark: SparkSession, landing: str, docs: DataFrame, work: str, at=None) -> DataFrame:
    """Land each feed-day's latest landable fetch into the landing table at ``landing``.

    The feed-days of chosen documents are replaced whole (a document with
    fewer codes removes the others); feed-days without a landable fetch are
    written to ``unlandable`` in a new folder under ``work`` and returned.
    """
    work = session.fresh_dir(work, "landing")
    chosen_path = f"{work}/chosen"
    documents.latest_landable(docs).write.parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    rows = documents.landed_rows(chosen, session.stamp(at))
    storage.replace_keys(
        spark,
        landing,
        schemas.RAW_QUOTES,
        "date",
        LANDING_ORDER,
        rows,
        chosen.select("feed_id", "date"),
        f"{work}/landing_stage",
    )
    unlandable = documents.unlandable_days(docs).join(chosen.select("feed_id", "date"), ["feed_id", "date"], "left_anti")
    unlandable.write.parquet(f"{work}/unlandable")
    return spark.read.parquet(f"{work}/unlandable")


def read_landing(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read a stored landing table, optionally for days ``start`` to ``end``."""
    return storage.read_table(spark, path, schemas.RAW_QUOTES, "date", start, end)


def land_documents_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Land the latest landable fetch of every feed-day into a new landing table."""
    work = session.work_dir(spark, "land_documents")
    land_documents(spark, f"{work}/landing", read_table(spark, root, "rate_docs"), work, at)
    return read_landing(spark, f"{work}/landing")


def copy_landing(spark: SparkSession, root: str, path: str) -> None:
    """Start a writable landing table at ``path`` from ``raw_quotes`` under ``root``."""
    storage.write_table(read_table(spark, root, "raw_quotes"), path, schemas.RAW_QUOTES, "date", LANDING_ORDER)


def raw_after_landing_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Merge the latest landable documents into a copy of the landing table; return it whole."""
    work = session.work_dir(spark, "raw_after_landing")
    copy_landing(spark, root, f"{work}/landing")
    land_documents(spark, f"{work}/landing", read_table(spark, root, "rate_docs"), work, at)
    return read_landing(spark, f"{work}/landing")


def daily_chain_job(spark: SparkSession, root: str, day="2026-12-28", at=None) -> DataFrame:
    """One day end to end: land the day's documents, load them into rates, update both marts.

    Returns the rates rows the day contributes.
    """
    work = session.work_dir(spark, "daily_chain")
    landing, rates_path = f"{work}/landing", f"{work}/rates"
    d = F.lit(day).cast("date")
    docs = read_table(spark, root, "rate_docs").where(F.col("date") == d)
    land_documents(spark, landing, docs, work, at)
    copy_rates(spark, root, rates_path)
    load_rates(spark, rates_path, read_landing(spark, landing, day, day), work, at, read_table(spark, root, "currencies"))
    updated = read_rates(spark, rates_path)
    marts.save_weekly(spark, marts.weekly_rates(updated, at), f"{work}/weekly", "overwrite")
    marts.save_volatility(
        spark, marts.volatility_increment(updated, day, at), f"{work}/volatility", mode="append"
    )
    return read_rates(spark, rates_path, day, day)
