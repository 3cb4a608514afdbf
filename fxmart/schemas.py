"""Declared schemas of the pipeline's tables.

Writes select columns by name against these schemas (see
``operators.storage.conform``), so column order in a job never matters.
"""

from pyspark.sql import types as T

RATE = T.DecimalType(10, 4)

CURRENCIES = T.StructType([
    T.StructField("char_code", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("num_code", T.StringType()),
])

FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType(), False),
    T.StructField("feed_name", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("base_code", T.StringType()),
    T.StructField("weekend_docs", T.BooleanType()),
    T.StructField("active_from", T.DateType()),
    T.StructField("retired_on", T.DateType()),
])

RATE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("feed_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("xml", T.StringType()),
])

# The landing table: every feed field as text, exactly as published.
QUOTE_FIELDS = ["NumCode", "CharCode", "Nominal", "Name", "Value"]

RAW_QUOTES = T.StructType(
    [T.StructField("feed_id", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(f, T.StringType()) for f in QUOTE_FIELDS]
    + [T.StructField("landed_at", T.TimestampType())]
)

RATES = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("char_code", T.StringType()),
    T.StructField("nominal", T.IntegerType()),
    T.StructField("value", RATE),
    T.StructField("rate_per_unit", RATE),
    T.StructField("loaded_at", T.TimestampType()),
])
RATES_KEY = ["feed_id", "rate_date", "char_code"]

WEEKLY = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("week_start_date", T.DateType()),
    T.StructField("week_end_date", T.DateType()),
    T.StructField("open_rate", RATE),
    T.StructField("close_rate", RATE),
    T.StructField("min_rate", RATE),
    T.StructField("max_rate", RATE),
    T.StructField("avg_rate", RATE),
    T.StructField("days_count", T.LongType()),
    T.StructField("version", T.TimestampType()),
])
WEEKLY_KEY = ["feed_id", "currency_code", "week_start_date"]

VOLATILITY = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("rate_per_unit", RATE),
    T.StructField("daily_return_pct", RATE),
    T.StructField("daily_return_abs", RATE),
    T.StructField("rolling_avg_30d", T.DoubleType()),
    T.StructField("rolling_volatility_30d", T.DoubleType()),
    T.StructField("rolling_avg_return_30d", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("version", T.TimestampType()),
])
VOLATILITY_KEY = ["feed_id", "currency_code", "rate_date"]

# The level-scored mart has no mean-return column.
VOLATILITY_LEVEL = T.StructType(
    [f for f in VOLATILITY.fields if f.name != "rolling_avg_return_30d"]
)

# The stored volatility table's declared shape: 4-place statistics, no NULLs,
# a 0/1 flag and no mean-return column.
VOLATILITY_STORED = T.StructType([
    T.StructField("currency_code", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("rate_per_unit", RATE),
    T.StructField("daily_return_pct", RATE),
    T.StructField("daily_return_abs", RATE),
    T.StructField("rolling_avg_30d", RATE),
    T.StructField("rolling_volatility_30d", RATE),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("is_anomaly", T.ByteType()),
    T.StructField("version", T.TimestampType()),
])

TABLES = {
    "currencies": CURRENCIES,
    "feeds": FEEDS,
    "rate_docs": RATE_DOCS,
    "raw_quotes": RAW_QUOTES,
    "corrections": RAW_QUOTES,
    "rates": RATES,
    "weekly_store": WEEKLY,
}

# Reports that loads keep: fetches that could not be landed, rows that stopped their feed-day, and
# what became of every feed-day.
UNLANDABLE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])
FAULTY_QUOTES = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("CharCode", T.StringType()),
    T.StructField("Nominal", T.StringType()),
    T.StructField("Value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
OUTCOMES = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])
