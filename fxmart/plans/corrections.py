"""Feed-days that were landed again after they had been loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.operators import quality, storage
from fxmart.plans import load, marts
from fxmart.sources.tables import read_table

LANDING = ["feed_id", "date", "landed_at"]


def rates_as_known(rates: DataFrame, corrections: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The rates as they were known at ``at``, before later loads and corrections.

    corrections: landing rows of feed-days landed again, whole. Each landing is checked on
    its own, like a feed-day in a load. The newest passing one before ``at`` stands for
    its whole feed-day; other feed-days keep their rows loaded before ``at``.
    """
    landed = corrections.where(F.col("landed_at") < session.stamp(at))
    flagged = quality.flag_kept(landed)
    failing = quality.failing_days(quality.day_counts(flagged, by=LANDING), by=LANDING)
    newest = landed.select(*LANDING).join(failing, LANDING, "left_anti").groupBy("feed_id", "date").agg(
        F.max("landed_at").alias("landed_at")
    )
    restated = load.typed_rates(flagged.join(newest, LANDING, "left_semi"), keep=["landed_at"])
    restated = restated.drop("loaded_at").withColumnRenamed("landed_at", "known_at")
    others = rates.where(F.col("loaded_at") < session.stamp(at)).join(
        newest.select("feed_id", F.col("date").alias("rate_date")), ["feed_id", "rate_date"], "left_anti"
    )
    return others.withColumnRenamed("loaded_at", "known_at").select(restated.columns).unionByName(restated)


def rates_as_known_job(spark: SparkSession, root: str, at="2024-01-01T00:00:00+00:00") -> DataFrame:
    """The rates as known at the end of 2023."""
    return rates_as_known(read_table(spark, root, "rates"), read_table(spark, root, "corrections"), at)


def rate_history(rates: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of each rate, with the time from which and until which it was valid.

    landed: all landing rows. A passing landing stands for its whole feed-day until the next
    one; before the first, the loaded rates do. Versions that follow each other without a change are one.
    """
    flagged = quality.flag_kept(landed)
    failing = quality.failing_days(quality.day_counts(flagged, by=LANDING), by=LANDING)
    in_order = Window.partitionBy("feed_id", "date").orderBy("landed_at")
    passing = landed.select(*LANDING).distinct().join(failing, LANDING, "left_anti")
    passing = passing.select(*LANDING, F.lead("landed_at").over(in_order).alias("valid_to"))
    restated = load.typed_rates(flagged.join(passing, LANDING), keep=["landed_at", "valid_to"]).drop("loaded_at")
    first = passing.groupBy("feed_id", F.col("date").alias("rate_date")).agg(F.min("landed_at").alias("valid_to"))
    loaded = rates.join(first, ["feed_id", "rate_date"], "left").where(F.col("valid_to").isNull() | (F.col("loaded_at") < F.col("valid_to")))
    versions = restated.withColumnRenamed("landed_at", "valid_from").unionByName(loaded.withColumnRenamed("loaded_at", "valid_from"))

    key, content = ["feed_id", "rate_date", "char_code"], F.struct("nominal", "value", "rate_per_unit")
    by_time = Window.partitionBy(*key).orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(by_time) == F.col("valid_from")) & F.lag(content).over(by_time).eqNullSafe(content)
    versions = versions.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    versions = versions.withColumn("stretch", F.sum("starts").over(by_time))
    return versions.groupBy(*key, "stretch").agg(
        *[F.first(c).alias(c) for c in ("nominal", "value", "rate_per_unit")],
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
    ).drop("stretch")


def rate_history_job(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the rates that were loaded, landed or corrected."""
    landed = read_table(spark, root, "raw_quotes").unionByName(read_table(spark, root, "corrections"))
    return rate_history(read_table(spark, root, "rates"), landed)


def newest_landings(corrections: DataFrame) -> DataFrame:
    """All rows of each feed-day's newest landing."""
    newest = corrections.groupBy("feed_id", "date").agg(F.max("landed_at").alias("landed_at"))
    return corrections.join(newest, LANDING, "left_semi")


def volatility_correction_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Load corrected feed-days into rates, refresh the volatility mart, and return the rows that could change.

    These are the corrected row and the 30 after it in each series that has, or had,
    a rate on the corrected day. Rejected corrections leave everything as it was and are
    written to ``rejected`` in the load's folder.
    """
    work = session.work_dir(spark, "volatility_correction")
    rates_path, mart_path = f"{work}/rates", f"{work}/volatility"
    before = read_table(spark, root, "rates")
    load.copy_rates(spark, root, rates_path)
    marts.save_volatility(spark, marts.volatility(before, at), mart_path)
    landings = newest_landings(read_table(spark, root, "corrections"))
    replaced = load.load_rates(spark, rates_path, landings, work, at, read_table(spark, root, "currencies")).replaced
    load.refresh_volatility(spark, mart_path, rates_path, replaced, work, at)
    after, key = load.read_rates(spark, rates_path), ["feed_id", "char_code", "rate_date"]
    corrected = before.select(*key).unionByName(after.select(*key)).join(replaced, ["feed_id", "rate_date"], "left_semi").distinct()
    affected = load.rows_after(after, corrected, 31).withColumnRenamed("char_code", "currency_code")
    return storage.read_table(spark, mart_path, schemas.VOLATILITY).join(affected, schemas.VOLATILITY_KEY, "left_semi")
