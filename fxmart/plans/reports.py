"""Reports on the landing table and the rates table: data quality, coverage and lateness."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.functions import dates
from fxmart.functions.quotes import DIGITS, KEPT_CODES
from fxmart.operators import quality
from fxmart.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def currency_dimension(spark: SparkSession, currencies: DataFrame, codes=KEPT_CODES) -> DataFrame:
    """The kept codes with their display names as stored (NULL when the dimension lacks a code)."""
    kept = spark.createDataFrame([(c,) for c in codes], "char_code string")
    names = currencies.select("char_code", "name")
    return kept.join(names, "char_code", "left").select("char_code", "name")


def currency_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The kept codes with their names from ``currencies``."""
    return currency_dimension(spark, _t(spark, root, "currencies"))


def late_landings(raw: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Feed-days first landed more than ``max_lag_days`` after the requested day."""
    per_day = raw.groupBy("feed_id", "date").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    per_day = per_day.withColumn("lag_days", F.datediff(dates.utc_date("landed_at"), F.col("date")))
    return per_day.where(F.col("lag_days") > max_lag_days).select(
        "feed_id", "date", "landed_at", "lag_days", "rows"
    )


def late_landings_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed-days of ``raw_quotes`` landed more than two days late."""
    return late_landings(_t(spark, root, "raw_quotes"))


def feed_day_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality profile of every landed feed-day."""
    return quality.feed_day_quality(_t(spark, root, "raw_quotes"), _t(spark, root, "currencies"))


def rejected_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed-days that cannot be loaded, per reason."""
    return quality.rejected_days(_t(spark, root, "raw_quotes"))


def quarantine_quotes_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows that would break the load, with their first reason."""
    return quality.quarantine(_t(spark, root, "raw_quotes"))


def key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (feed, day, code) keys among kept rows."""
    return quality.quote_key_violations(_t(spark, root, "raw_quotes"))


def orphan_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Quoted codes missing from the currency dimension."""
    return quality.orphan_codes(_t(spark, root, "raw_quotes"), _t(spark, root, "currencies"))


def rates_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    """Key violations of the ``rates`` table."""
    return quality.rates_integrity(_t(spark, root, "rates"), _t(spark, root, "currencies"))


def nominal_changes(raw: DataFrame) -> DataFrame:
    """Dates where a series (feed, code text as stored) changes its quote's number of units."""
    valid = raw.where(
        F.col("CharCode").isNotNull() & F.col("Nominal").rlike(DIGITS)
    ).withColumn("n", F.col("Nominal").try_cast("int")).where(F.col("n") > 0)
    daily = valid.groupBy("feed_id", F.col("CharCode").alias("char_code"), "date").agg(
        F.min("n").alias("new_nominal")
    )
    w = Window.partitionBy("feed_id", "char_code").orderBy("date")
    daily = daily.withColumn("old_nominal", F.lag("new_nominal").over(w)).withColumn(
        "prev_date", F.lag("date").over(w)
    )
    return daily.where(F.col("old_nominal") != F.col("new_nominal")).select(
        "feed_id", "char_code", "date", "prev_date", "old_nominal", "new_nominal"
    )


def nominal_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Dates where a series changes its nominal."""
    return nominal_changes(_t(spark, root, "raw_quotes"))


def feed_coverage(feeds: DataFrame, raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Per registered feed: landed rows, days, first and last day, codes, and loaded days.

    Raw rows are reduced to one row per feed and day, and to one per feed and code.
    Each is a small part of the rows, unlike the combinations of day and code.
    """
    days = raw.groupBy("feed_id", "date").agg(F.count(F.lit(1)).alias("n"))
    landed = days.groupBy("feed_id").agg(
        F.sum("n").alias("raw_rows"),
        F.count("date").alias("raw_days"),
        F.min("date").alias("first_raw_date"),
        F.max("date").alias("last_raw_date"),
    )
    quoted = raw.select("feed_id", "CharCode").distinct().groupBy("feed_id").agg(F.count("CharCode").alias("codes"))
    loaded = rates.groupBy("feed_id").agg(F.count_distinct("rate_date").alias("rates_days"))
    out = feeds.select("feed_id")
    for part in (landed, quoted, loaded):
        out = out.join(part, "feed_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "feed_id",
        F.coalesce("raw_rows", zero).alias("raw_rows"),
        F.coalesce("raw_days", zero).alias("raw_days"),
        "first_raw_date",
        "last_raw_date",
        F.coalesce("codes", zero).alias("codes"),
        F.coalesce("rates_days", zero).alias("rates_days"),
    )


def feed_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed and loaded history per registered feed."""
    return feed_coverage(_t(spark, root, "feeds"), _t(spark, root, "raw_quotes"), _t(spark, root, "rates"))


@F.pandas_udf(T.StringType())
def _nfc_strip(s: pd.Series) -> pd.Series:
    """NFC form with leading and trailing white space removed (Python's notion of white space)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


def name_mismatches(raw: DataFrame, currencies: DataFrame) -> DataFrame:
    """Landed names that differ from the dimension's, and whether only spacing or Unicode form differs.

    Names are first reduced to distinct (code, name) pairs with counts; only
    those pairs pass through the small normalisation helper.
    """
    pairs = raw.where(F.col("CharCode").isNotNull() & F.col("Name").isNotNull()).groupBy(
        F.col("CharCode").alias("char_code"), F.col("Name").alias("name")
    ).agg(F.count(F.lit(1)).alias("rows"))
    dim = currencies.where(F.col("char_code").isNotNull()).select(
        F.col("char_code").alias("dim_code"), F.col("name").alias("dim_name")
    )
    joined = pairs.join(dim, F.col("char_code") == F.col("dim_code"), "inner")
    differ = joined.where(~F.col("name").eqNullSafe(F.col("dim_name")))
    same = F.coalesce(_nfc_strip("name") == _nfc_strip("dim_name"), F.lit(False))
    return differ.select("char_code", "name", "rows", same.alias("same_after_cleanup"))


def name_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed names that differ from the dimension's."""
    return name_mismatches(_t(spark, root, "raw_quotes"), _t(spark, root, "currencies"))


def approx_feeds_per_code(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per code text and month: exact row count and an HLL estimate of distinct feeds.

    The HLL sketch counts exactly while it holds few values and has a relative
    standard error of about 0.8% beyond that (lgConfigK 14); sketches merge
    map-side, so a code quoted by every feed costs one small state per task.
    """
    df = raw.where(F.col("CharCode").isNotNull())
    out = df.groupBy(F.col("CharCode").alias("char_code"), dates.month_start("date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.col("feed_id"), lg_config_k).alias("sketch"),
    )
    return out.select("char_code", "month_start", "rows", F.hll_sketch_estimate("sketch").alias("feeds"))


def approx_feeds_per_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct feeds per code and month."""
    return approx_feeds_per_code(_t(spark, root, "raw_quotes"))
