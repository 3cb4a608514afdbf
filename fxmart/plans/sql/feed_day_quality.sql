-- Profile of every landed feed-day (DuckDB).
WITH r AS (
  SELECT feed_id, date, CharCode, Nominal, Value, replace(Value, ',', '.') AS vtext,
    coalesce(CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY'), false) AS kept,
    CharCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM currencies c WHERE c.char_code = raw_quotes.CharCode) AS orphan
  FROM raw_quotes
), f AS (
  SELECT *,
    kept AND (
      coalesce(Value IS NOT NULL AND (NOT regexp_full_match(vtext, '[+-]?[0-9]+([.][0-9]+)?')
        OR TRY_CAST(vtext AS DECIMAL(38, 10)) IS NULL OR abs(TRY_CAST(vtext AS DECIMAL(38, 10))) > 999999.9999), false)
      OR coalesce(Nominal IS NOT NULL AND NOT (regexp_full_match(Nominal, '[0-9]+')
        AND coalesce(TRY_CAST(Nominal AS INTEGER) > 0, false)), false)) AS problem,
    CASE WHEN kept THEN count(*) FILTER (WHERE kept) OVER (PARTITION BY feed_id, date, CharCode) ELSE 0 END AS kept_same
  FROM r
)
SELECT feed_id, date, count(*) AS rows, count(*) FILTER (WHERE kept) AS kept_rows,
  count(*) FILTER (WHERE kept AND Value IS NULL) AS null_values,
  count(*) FILTER (WHERE problem) AS problem_rows,
  count(*) FILTER (WHERE kept_same > 1) AS repeated_rows,
  count(*) FILTER (WHERE orphan) AS orphan_rows,
  count(*) FILTER (WHERE problem) = 0 AND count(*) FILTER (WHERE kept_same > 1) = 0 AS loadable
FROM f GROUP BY feed_id, date
