-- Every kept row that would break the load, with its first reason (DuckDB).
WITH kept AS (
  SELECT feed_id, date, CharCode, Nominal, Value, replace(Value, ',', '.') AS vtext,
    count(*) OVER (PARTITION BY feed_id, date, CharCode) AS n_code
  FROM raw_quotes WHERE CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')
), r AS (
  SELECT *, CASE
    WHEN Value IS NOT NULL AND NOT regexp_full_match(vtext, '[+-]?[0-9]+([.][0-9]+)?') THEN 'malformed_value'
    WHEN Value IS NOT NULL AND (TRY_CAST(vtext AS DECIMAL(38, 10)) IS NULL
      OR abs(TRY_CAST(vtext AS DECIMAL(38, 10))) > 999999.9999) THEN 'overflow'
    WHEN Nominal IS NOT NULL AND NOT (regexp_full_match(Nominal, '[0-9]+')
      AND coalesce(TRY_CAST(Nominal AS INTEGER) > 0, false)) THEN 'bad_nominal'
    WHEN n_code > 1 THEN 'duplicate_code'
  END AS reason FROM kept
)
SELECT feed_id, date, CharCode, Nominal, Value, reason FROM r WHERE reason IS NOT NULL
