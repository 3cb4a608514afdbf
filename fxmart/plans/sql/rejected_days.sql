-- Per feed-day and reason, the kept rows showing it (DuckDB).
WITH kept AS (
  SELECT feed_id, date, CharCode, Nominal, Value, replace(Value, ',', '.') AS vtext,
    count(*) OVER (PARTITION BY feed_id, date, CharCode) AS n_code
  FROM raw_quotes WHERE CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')
), reasons AS (
  SELECT feed_id, date, 'malformed_value' AS reason FROM kept
    WHERE Value IS NOT NULL AND NOT regexp_full_match(vtext, '[+-]?[0-9]+([.][0-9]+)?')
  UNION ALL
  SELECT feed_id, date, 'overflow' FROM kept
    WHERE Value IS NOT NULL AND regexp_full_match(vtext, '[+-]?[0-9]+([.][0-9]+)?')
      AND (TRY_CAST(vtext AS DECIMAL(38, 10)) IS NULL OR abs(TRY_CAST(vtext AS DECIMAL(38, 10))) > 999999.9999)
  UNION ALL
  SELECT feed_id, date, 'bad_nominal' FROM kept
    WHERE Nominal IS NOT NULL AND NOT (regexp_full_match(Nominal, '[0-9]+') AND coalesce(TRY_CAST(Nominal AS INTEGER) > 0, false))
  UNION ALL
  SELECT feed_id, date, 'duplicate_code' FROM kept WHERE n_code > 1
)
SELECT feed_id, date, reason, count(*) AS rows FROM reasons GROUP BY ALL
