"""Checks on landed quotes and loaded rates: value problems, repeated keys, orphan codes.

Every check is a grouped aggregate or a broadcast semi/anti join against the
small currency dimension; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.quotes import (
    BAD_NOMINAL,
    DUPLICATE_CODE,
    KEPT_CODES,
    MALFORMED_VALUE,
    OVERFLOW,
    UNKNOWN_CODE,
    is_kept,
    nominal_problem,
    value_problem,
)

FEED_DAY = ["feed_id", "date"]


def dimension_codes(currencies: DataFrame) -> DataFrame:
    """Distinct non-NULL codes of the currency dimension, which Spark broadcasts if they are few."""
    return currencies.select(F.col("char_code").alias("_dim_code")).where(
        F.col("_dim_code").isNotNull()
    ).distinct()


def with_orphan_flag(df: DataFrame, currencies: DataFrame, code_col: str = "CharCode") -> DataFrame:
    """Add ``is_orphan``: a non-NULL code that equals no dimension code exactly."""
    dim = dimension_codes(currencies)
    joined = df.join(dim, F.col(code_col) == F.col("_dim_code"), "left")
    return joined.withColumn(
        "is_orphan", F.col(code_col).isNotNull() & F.col("_dim_code").isNull()
    ).drop("_dim_code")


def flag_kept(raw: DataFrame, codes=KEPT_CODES) -> DataFrame:
    """Kept-currency landing rows with their value and nominal problems (no shuffle).

    The filter on the code is pushed into the Parquet scan.
    """
    kept = raw.where(is_kept("CharCode", codes))
    return kept.withColumn("value_problem", value_problem("Value")).withColumn(
        "nominal_problem", nominal_problem("Nominal")
    )


def _n(cond):
    """The number of rows in a group for which ``cond`` holds."""
    return F.coalesce(F.sum(cond.cast("long")), F.lit(0).cast("long"))


def _code_counts(codes=KEPT_CODES):
    """The rows of each kept code in a group: one counter per code, so codes need no groups of their own."""
    return F.array(*[F.struct(F.lit(c).alias("code"), _n(F.col("CharCode") == c).alias("rows")) for c in codes])


def day_counts(flagged: DataFrame, codes=KEPT_CODES, by=FEED_DAY) -> DataFrame:
    """Per feed-day: rows with each value or nominal problem, and ``codes``, the rows of each kept code.

    A plain grouped aggregate with one counter per code, combined map-side, so its
    shuffle carries one row per feed-day and task, however many rows a feed-day has.
    """
    return flagged.groupBy(*by).agg(
        _n(F.col("value_problem") == MALFORMED_VALUE).alias("malformed"),
        _n(F.col("value_problem") == OVERFLOW).alias("overflow"),
        _n(F.col("nominal_problem").isNotNull()).alias("bad_nominal"),
        _n(F.col("value_problem").isNotNull() | F.col("nominal_problem").isNotNull()).alias("problem_rows"),
        _code_counts(codes).alias("codes"),
    )


def _repeated(counts: str = "codes"):
    """The codes that a feed-day holds more than once, with their rows."""
    return F.filter(counts, lambda c: c["rows"] > 1)


def _unknown(unlisted, counts: str = "codes"):
    """The kept codes of a feed-day that the currency dimension lacks, with their rows."""
    return F.filter(counts, lambda c: (c["rows"] > 0) & c["code"].isin(list(unlisted)))


def unlisted_codes(currencies: DataFrame, codes=KEPT_CODES) -> list[str]:
    """The kept codes that the currency dimension lacks."""
    listed = currencies.where(F.col("char_code").isin(list(codes))).select("char_code").distinct().collect()
    return sorted(set(codes) - {r.char_code for r in listed})


def failing_days(counts: DataFrame, by=FEED_DAY, unlisted=()) -> DataFrame:
    """Feed-days with a problem row, a repeated code or one of the ``unlisted`` codes: they load nothing."""
    wrong = (F.col("problem_rows") > 0) | (F.size(_repeated()) > 0) | (F.size(_unknown(unlisted)) > 0)
    return counts.where(wrong).select(*by)


def passing_rows(flagged: DataFrame, failing: DataFrame) -> DataFrame:
    """Kept rows of feed-days that are not failing.

    An anti join against the failing feed-days, which are few; adaptive
    execution broadcasts them when their measured size allows, so the kept
    rows themselves are not shuffled, and falls back to a shuffled join
    (with skew splitting) when they are many.
    """
    return flagged.join(failing, FEED_DAY, "left_anti")


def kept_quotes(raw: DataFrame, codes=KEPT_CODES, unlisted=()) -> DataFrame:
    """Kept-currency landing rows with their first problem, if any, and the code's count in its feed-day.

    ``problem`` is the first of 'malformed_value', 'overflow', 'bad_nominal',
    'duplicate_code', 'unknown_code' (one of ``unlisted``) that applies. Repeated codes come from the pre-aggregated
    counts and are joined back; they are rare, so they fit a hash table and no task has to sort all its rows.
    """
    flagged = flag_kept(raw, codes)
    repeated = day_counts(flagged, codes).select(*FEED_DAY, F.inline(_repeated())).toDF(*FEED_DAY, "CharCode", "code_rows")
    rows = flagged.join(repeated.hint("shuffle_hash"), [*FEED_DAY, "CharCode"], "left").withColumn(
        "code_rows", F.coalesce(F.col("code_rows"), F.lit(1).cast("long"))
    )
    return rows.withColumn(
        "problem",
        F.coalesce(
            F.col("value_problem"),
            F.col("nominal_problem"),
            F.when(F.col("code_rows") > 1, F.lit(DUPLICATE_CODE)),
            F.when(F.col("CharCode").isin(list(unlisted)), F.lit(UNKNOWN_CODE)),
        ),
    )


def code_rows(codes="codes"):
    """The rows of all codes in a feed-day's counts."""
    return F.aggregate(codes, F.lit(0).cast("long"), lambda total, c: total + c["rows"])


def rejected_from_counts(counts: DataFrame, unlisted=()) -> DataFrame:
    """Per feed-day and reason, the kept rows showing it (only non-zero counts)."""
    reasons = {
        MALFORMED_VALUE: F.col("malformed"), OVERFLOW: F.col("overflow"),
        BAD_NOMINAL: F.col("bad_nominal"), DUPLICATE_CODE: code_rows(_repeated()),
        UNKNOWN_CODE: code_rows(_unknown(unlisted)),
    }
    listed = F.array(*[F.struct(F.lit(reason).alias("reason"), rows.alias("rows")) for reason, rows in reasons.items()])
    return counts.select(*FEED_DAY, F.inline(listed)).where(F.col("rows") > 0)


def rejected_days(raw: DataFrame, codes=KEPT_CODES) -> DataFrame:
    """Per feed-day and reason, the number of kept rows showing it (only non-zero counts)."""
    return rejected_from_counts(day_counts(flag_kept(raw, codes), codes))


def quarantine(raw: DataFrame, codes=KEPT_CODES, unlisted=()) -> DataFrame:
    """Every kept row that would break the load, once per occurrence, with its first reason."""
    return kept_quotes(raw, codes, unlisted).where(F.col("problem").isNotNull()).select(
        *FEED_DAY, "CharCode", "Nominal", "Value", F.col("problem").alias("reason")
    )


def quote_key_violations(raw: DataFrame, codes=KEPT_CODES) -> DataFrame:
    """(feed_id, date, code) groups of kept rows held by more than one row.

    Repeated keys are rare, so only the weeks of a series that have any are grouped by day and value.
    A week has some if it has more rows than different days: a count and a bit for each day show it.
    Weeks are told apart by a hash. If two share one, both may be grouped for nothing, but none is missed.
    The join looks these weeks up in a hash table, so no task has to sort all its rows.
    """
    kept = raw.where(is_kept("CharCode", codes)).select(*FEED_DAY, F.col("CharCode").alias("char_code"), "Value")
    week = F.xxhash64("feed_id", F.trunc("date", "week"), "char_code")
    day = F.call_function("shiftleft", F.lit(1), F.coalesce(F.weekday("date"), F.lit(0)))
    weeks = kept.groupBy(week.alias("_week")).agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(day).alias("_days"))
    repeated = weeks.where(F.col("_rows") > F.bit_count("_days")).select("_week")
    return (
        kept.join(repeated.hint("shuffle_hash"), week == F.col("_week"), "left_semi")
        .groupBy(*FEED_DAY, "char_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Value").alias("distinct_values"))
        .where(F.col("rows") > 1)
    )


def orphan_codes(raw: DataFrame, currencies: DataFrame) -> DataFrame:
    """Quoted codes missing from the dimension: rows, distinct feeds, first and last day."""
    dim = dimension_codes(currencies)
    orphans = raw.where(F.col("CharCode").isNotNull()).join(
        dim, F.col("CharCode") == F.col("_dim_code"), "left_anti"
    )
    return orphans.groupBy(F.col("CharCode").alias("char_code")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("feed_id").alias("feeds"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def rates_integrity(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Violations of the rates table's keys: duplicate keys, NULL keys, orphan codes.

    An empty result means the table is valid; loaders refuse to write otherwise.
    """
    key = ["feed_id", "rate_date", "char_code"]
    counted = rates.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.col("feed_id").isNull() | F.col("rate_date").isNull() | F.col("char_code").isNull()
    dupes = counted.where(~any_null & (F.col("rows") > 1)).withColumn("kind", F.lit("duplicate_key"))
    nulls = counted.where(any_null).withColumn("kind", F.lit("null_key"))
    dim = dimension_codes(currencies)
    orphans = (
        counted.where(F.col("char_code").isNotNull())
        .join(dim, F.col("char_code") == F.col("_dim_code"), "left_anti")
        .withColumn("kind", F.lit("orphan_code"))
    )
    cols = ["kind", *key, "rows"]
    return dupes.select(cols).unionByName(nulls.select(cols)).unionByName(orphans.select(cols))


def feed_day_quality(raw: DataFrame, currencies: DataFrame, codes=KEPT_CODES) -> DataFrame:
    """Profile of every landed feed-day and whether it can be loaded.

    Rows are flagged in place (the orphan test is a broadcast join against the
    dimension), then counted per feed-day, with a counter for each kept code.
    The counts are combined map-side, so a task holds one group per feed-day,
    and repeated rows or a feed-day holding a large share of the rows are
    reduced before anything moves.
    """
    rows = with_orphan_flag(raw.select(*FEED_DAY, "CharCode", "Nominal", "Value"), currencies)
    kept = is_kept("CharCode", codes) & F.col("CharCode").isNotNull()
    rows = rows.withColumn("kept", F.coalesce(kept, F.lit(False)))
    rows = rows.withColumn(
        "problem",
        F.when(
            F.col("kept"),
            F.coalesce(value_problem("Value"), nominal_problem("Nominal")).isNotNull(),
        ).otherwise(F.lit(False)),
    )
    per_day = rows.groupBy(*FEED_DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        _n(F.col("kept")).alias("kept_rows"),
        _n(F.col("kept") & F.col("Value").isNull()).alias("null_values"),
        _n(F.col("problem")).alias("problem_rows"),
        code_rows(F.filter(_code_counts(codes), lambda c: c["rows"] > 1)).alias("repeated_rows"),
        _n(F.col("is_orphan")).alias("orphan_rows"),
    )
    return per_day.withColumn(
        "loadable", (F.col("problem_rows") == 0) & (F.col("repeated_rows") == 0)
    )
