"""Corrected feed-days: restating rates as of a time, and the volatility rows that a correction reaches."""

from bisect import bisect_left
from collections import defaultdict

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from fxmart.operators import quality
from fxmart.plans import corrections, load, marts
from fxmart.sources.tables import read_table

AS_KNOWN = """
WITH c AS (
  SELECT * FROM corrections WHERE landed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), kept AS (
  SELECT *, replace(Value, ',', '.') AS v, count(*) OVER (PARTITION BY feed_id, date, landed_at, CharCode) AS copies
  FROM c WHERE CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')
), failed AS (
  SELECT DISTINCT feed_id, date, landed_at FROM kept
  WHERE copies > 1 OR NOT regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') OR abs(TRY_CAST(v AS DOUBLE)) >= 1000000
    OR NOT regexp_full_match(Nominal, '[0-9]+') OR TRY_CAST(Nominal AS INT) = 0
), newest AS (
  SELECT feed_id, date, max(landed_at) AS landed_at FROM c ANTI JOIN failed USING (feed_id, date, landed_at) GROUP BY ALL
)
SELECT feed_id, date AS rate_date, CharCode AS char_code, CAST(v AS DECIMAL(10, 4)) AS value, landed_at AS known_at
FROM kept SEMI JOIN newest USING (feed_id, date, landed_at)
UNION ALL
SELECT feed_id, rate_date, char_code, value, loaded_at FROM rates r
WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM newest n WHERE n.feed_id = r.feed_id AND n.date = r.rate_date)
"""


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_rates_as_known(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    known = corrections.rates_as_known_job(spark, root)
    assert_same(known.drop("nominal", "rate_per_unit"), root, AS_KNOWN)


def test_correction_gives_the_rows_of_a_full_rebuild(spark, sf001):
    got = corrections.volatility_correction_job(spark, sf001)
    rates, landed = read_table(spark, sf001, "rates"), corrections.newest_landings(read_table(spark, sf001, "corrections"))
    new = load.normalize_rates(landed)
    days = new.select("feed_id", "rate_date").distinct()
    rebuilt = marts.volatility(rates.join(days, ["feed_id", "rate_date"], "left_anti").unionByName(new)).drop("version")
    rows = got.drop("version")
    assert rows.count() > 0
    assert rows.exceptAll(rebuilt).isEmpty()
    old = marts.volatility(rates).drop("version")
    assert rebuilt.exceptAll(old).exceptAll(rows).isEmpty()

    # Exactly the rows on a corrected day or among the next 30 of the series, even where a currency was removed.
    key = ["feed_id", "char_code", "rate_date"]
    replaced = landed.select("feed_id", F.col("date").alias("rate_date")).distinct()
    replaced = replaced.join(quality.rejected_days(landed).select("feed_id", F.col("date").alias("rate_date")), ["feed_id", "rate_date"], "left_anti")
    updated = rates.join(replaced, ["feed_id", "rate_date"], "left_anti").select(*key).unionByName(new.select(*key))
    corrected = rates.select(*key).unionByName(new.select(*key)).join(replaced, ["feed_id", "rate_date"], "left_semi")
    series, days = defaultdict(list), defaultdict(set)
    for r in updated.collect():
        series[r.feed_id, r.char_code].append(r.rate_date)
    for r in corrected.collect():
        days[r.feed_id, r.char_code].add(r.rate_date)
    reached, removed = set(), 0
    for name, marks in days.items():
        dates = sorted(series[name])
        for day in marks:
            at = bisect_left(dates, day)
            own = dates[at : at + 1] == [day]
            removed += not own
            reached |= {(*name, d) for d in dates[at : at + 30 + own]}
    in_mart = {(r.feed_id, r.currency_code, r.rate_date) for r in rebuilt.collect()}
    assert removed > 0
    assert {(r.feed_id, r.currency_code, r.rate_date) for r in rows.collect()} == reached & in_mart
