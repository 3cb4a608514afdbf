"""Nothing is lost or left over: split landings, tables in folders, shrinking marts, stray rows, odd documents."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxmart import schemas, session
from fxmart.functions.quotes import nominal_problem, value_problem
from fxmart.operators import storage
from fxmart.plans import anomaly_model, load, marts
from fxmart.streaming import catch_up
from fxmart.streaming import marts as streaming_marts

DAY, LANDED = dt.date(2025, 3, 3), dt.datetime(2025, 3, 3, 12)


def quotes(spark, *codes):
    rows = [(1, DAY, "840", code, "1", code, "80,5", LANDED) for code in codes]
    return spark.createDataFrame(rows, schemas.RAW_QUOTES)


def test_feed_day_split_over_files_and_runs(spark):
    work = session.work_dir(spark, "split_day")
    table = f"{work}/raw_quotes.parquet"
    for code in ("USD", "EUR"):
        quotes(spark, code).coalesce(1).write.mode("append").parquet(table)
        landing = catch_up.table_stream(spark, work, "raw_quotes", schemas.RAW_QUOTES)
        catch_up.load_catch_up(spark, landing, lambda: spark.read.parquet(table), f"{work}/rates", f"{work}/state")
    assert {r.char_code for r in load.read_rates(spark, f"{work}/rates").collect()} == {"USD", "EUR"}


def test_stream_of_a_table_in_month_folders(spark, sf001):
    work = session.work_dir(spark, "folders")
    rates = spark.read.parquet(f"{sf001}/rates.parquet")
    storage.write_table(rates, f"{work}/rates.parquet", schemas.RATES, "rate_date", load.RATES_ORDER)
    assert streaming_marts.streaming_weekly_job(spark, work).count() == marts.weekly_rates(rates).count()


def test_last_loaded_version_in_a_batch_counts(spark):
    work = session.work_dir(spark, "versions")
    rows = [(1, DAY, "USD", 1, Decimal(v), Decimal(v), LANDED + dt.timedelta(hours=v)) for v in (80, 81)]
    spark.createDataFrame(rows, schemas.RATES).coalesce(1).write.parquet(f"{work}/rates.parquet")
    week = streaming_marts.streaming_weekly_job(spark, work).collect()
    assert [(r.days_count, r.close_rate) for r in week] == [(1, Decimal(81))]


def test_rebuilt_mart_has_no_old_months(spark, sf001):
    path = f"{session.work_dir(spark, 'rebuild')}/mart"
    rates = spark.read.parquet(f"{sf001}/rates.parquet")
    marts.save_weekly(spark, marts.weekly_rates(rates), path)
    few = marts.weekly_rates(rates.where("rate_date < '2023-03-01'"))
    assert marts.save_weekly(spark, few, path).count() == few.count()


def test_row_outside_the_replaced_keys_fails(spark):
    path = f"{session.work_dir(spark, 'stray')}/rates"
    row = spark.createDataFrame([(1, DAY, "USD", 1, Decimal(80), Decimal(80), LANDED)], schemas.RATES)
    other = spark.createDataFrame([(2, DAY)], "feed_id long, rate_date date")
    with pytest.raises(Exception, match="none of the replaced keys"):
        storage.replace_keys(spark, path, schemas.RATES, "rate_date", load.RATES_ORDER, row, other, f"{path}-stage")
    assert load.read_rates(spark, path).count() == 0


def test_numbers_end_where_the_text_ends(spark):
    row = spark.sql("select '80,1\\n' as v, '1\\n' as n").select(value_problem("v"), nominal_problem("n")).first()
    assert tuple(row) == ("malformed_value", "bad_nominal")


# Documents made up for the test, some of them damaged on purpose.
QUOTE = "<Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>80</Value></Valute>"
ROOT = f'<ValCurs Date="03.03.2025">{QUOTE}</ValCurs>'


def test_every_new_day_is_scored_or_explained(spark, sf001):
    rates = spark.read.parquet(f"{sf001}/rates.parquet")
    scored = anomaly_model.learned_anomalies(rates)
    assert scored.count() == rates.where("rate_date >= '2024-01-01'").count()
    assert scored.where(F.col("score").isNull() == F.col("reason").isNull()).isEmpty()


def test_many_replaced_keys_are_not_broadcast(spark, monkeypatch):
    """Stored keys are small on disk, so Spark would broadcast any number of them."""
    work = session.work_dir(spark, "many_keys")
    row = spark.createDataFrame([(1, DAY, "USD", 1, Decimal(80), Decimal(80), LANDED)], schemas.RATES)
    storage.write_table(row, f"{work}/rates", schemas.RATES, "rate_date", load.RATES_ORDER)
    spark.range(150_000).select(F.col("id").alias("feed_id"), F.lit(DAY).alias("rate_date")).write.parquet(f"{work}/keys")
    written, write = [], storage.write_table
    monkeypatch.setattr(storage, "write_table", lambda df, *args, **how: written.append(df) or write(df, *args, **how))
    keys = spark.read.parquet(f"{work}/keys")
    storage.replace_keys(spark, f"{work}/rates", schemas.RATES, "rate_date", load.RATES_ORDER, row.where("false"), keys, f"{work}/stage")
    assert "BroadcastHashJoin" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert load.read_rates(spark, f"{work}/rates").isEmpty()
