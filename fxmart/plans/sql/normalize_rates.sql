-- Typed rates for the passing feed-days of raw_quotes (DuckDB).
WITH kept AS (
  SELECT feed_id, date, CharCode, Nominal, Value, replace(Value, ',', '.') AS vtext
  FROM raw_quotes
  WHERE CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')
), flagged AS (
  SELECT *,
    coalesce(Value IS NOT NULL AND (
        NOT regexp_full_match(vtext, '[+-]?[0-9]+([.][0-9]+)?')
        OR TRY_CAST(vtext AS DECIMAL(38, 10)) IS NULL
        OR abs(TRY_CAST(vtext AS DECIMAL(38, 10))) > 999999.9999), false)
    OR coalesce(Nominal IS NOT NULL AND NOT (
        regexp_full_match(Nominal, '[0-9]+') AND coalesce(TRY_CAST(Nominal AS INTEGER) > 0, false)), false)
      AS bad,
    count(*) OVER (PARTITION BY feed_id, date, CharCode) AS n_code
  FROM kept
), failing AS (
  SELECT feed_id, date FROM flagged GROUP BY feed_id, date HAVING bool_or(bad OR n_code > 1)
), typed AS (
  SELECT f.feed_id, f.date, f.CharCode,
    TRY_CAST(f.Nominal AS INTEGER) AS nominal,
    CAST(f.vtext AS DECIMAL(10, 4)) AS value
  FROM flagged f ANTI JOIN failing d USING (feed_id, date)
)
SELECT feed_id, date AS rate_date, CharCode AS char_code, nominal, value,
  CASE WHEN nominal IS NOT NULL AND nominal <> 0 THEN
    CAST(((2 * CAST(value * 10000 AS BIGINT) + nominal) // (2 * nominal)) AS DECIMAL(18, 0)) * 0.0001
  END AS rate_per_unit
FROM typed
