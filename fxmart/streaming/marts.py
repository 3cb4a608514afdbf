"""Marts maintained from rates read as a stream.

Both marts keep no streaming state: each micro-batch merges its rows into a
rates history table (replacing rows of the same key, so a corrected row wins)
and recomputes only what the batch can change, reading the history through
partition pruning:

* weekly -- the (series, week) groups the batch touched, rebuilt from all
  their history rows, so a row arriving weeks late updates its week;
* volatility -- per feed, the rows from its first changed day on, with 30
  earlier rows as context (the same refresh the batch loader uses).

A stateful streaming aggregation would have to keep every series and week in
its state forever, since a late row may still arrive for any of them; this
way the work and the memory follow the batch, and the checkpoint only tracks
which files were processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.functions import dates
from fxmart.operators import storage
from fxmart.operators.windows import latest_version
from fxmart.plans import load, marts
from fxmart.streaming.catch_up import table_stream


def refresh_weeks(spark: SparkSession, mart_path: str, history_path: str, touched: DataFrame, work: str, at=None) -> None:
    """Rebuild the weekly rows of the ``touched`` (feed_id, currency_code, week_start_date) keys
    from the rates history at ``history_path``, reading only the months those weeks span."""
    work = session.fresh_dir(work, "weeks")
    touched = touched.distinct()
    touched_path = f"{work}/touched_weeks"
    touched.write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)
    months = [r[0] for r in touched.select(F.trunc("week_start_date", "month")).distinct().collect()]
    # a week can reach into the next month; read that month too
    months = set(months) | {m + dt.timedelta(days=40) for m in months}
    months = sorted({m.replace(day=1) for m in months})
    rows = storage.read_months(spark, history_path, schemas.RATES, months)
    rows = rows.withColumn("week_start_date", dates.week_start("rate_date")).join(
        touched.withColumnRenamed("currency_code", "char_code"), ["feed_id", "char_code", "week_start_date"], "left_semi"
    ).drop("week_start_date")
    weekly = marts.weekly_rates(rows, at)
    storage.replace_keys(
        spark, mart_path, schemas.WEEKLY, "week_start_date", marts.WEEKLY_ORDER, weekly,
        touched.select(*schemas.WEEKLY_KEY), f"{work}/weekly_stage",
    )


def _merge_into_history(spark: SparkSession, batch: DataFrame, history_path: str, work: str) -> DataFrame:
    """Write the batch once, merge it into the history by rates key, and return the batch rows.

    Of several versions of a rate in the batch, the one loaded last counts.
    """
    latest_version(batch, schemas.RATES_KEY, "loaded_at").write.parquet(f"{work}/rows")
    rows = spark.read.schema(schemas.RATES).parquet(f"{work}/rows")
    storage.replace_keys(
        spark, history_path, schemas.RATES, "rate_date", load.RATES_ORDER, rows,
        rows.select(*schemas.RATES_KEY), f"{work}/history_stage",
    )
    return rows


def maintain_weekly(spark: SparkSession, rates: DataFrame, mart_path: str, history_path: str, state: str) -> None:
    """Run until caught up: merge each batch into the history, then rebuild the weeks it touched."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        work = session.fresh_dir(f"{state}/batches", str(batch_id))
        rows = _merge_into_history(spark, batch, history_path, work)
        touched = rows.select(
            "feed_id", F.col("char_code").alias("currency_code"), dates.week_start("rate_date").alias("week_start_date")
        )
        refresh_weeks(spark, mart_path, history_path, touched, work)

    query = (
        rates.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the weekly mart from ``rates`` read as a stream; return the final mart."""
    work = session.work_dir(spark, "streaming_weekly")
    rates = table_stream(spark, root, "rates", schemas.RATES)
    maintain_weekly(spark, rates, f"{work}/mart", f"{work}/history", work)
    return storage.read_table(spark, f"{work}/mart", schemas.WEEKLY)


def maintain_volatility(spark: SparkSession, rates: DataFrame, mart_path: str, history_path: str, state: str) -> None:
    """Run until caught up: merge each batch into the history, then refresh the affected rows."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        work = session.fresh_dir(f"{state}/batches", str(batch_id))
        rows = _merge_into_history(spark, batch, history_path, work)
        changed = rows.select("feed_id", "rate_date").distinct()
        load.refresh_volatility(spark, mart_path, history_path, changed, work)

    query = (
        rates.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the volatility mart from ``rates`` read as a stream; return the final mart."""
    work = session.work_dir(spark, "streaming_volatility")
    rates = table_stream(spark, root, "rates", schemas.RATES)
    maintain_volatility(spark, rates, f"{work}/mart", f"{work}/history", work)
    return storage.read_table(spark, f"{work}/mart", schemas.VOLATILITY)
