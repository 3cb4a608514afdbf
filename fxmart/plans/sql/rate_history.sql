-- Every version of each rate with the time it was valid (DuckDB).
WITH landed AS (
  SELECT feed_id, date, landed_at, CharCode, Nominal, Value FROM raw_quotes
  UNION ALL SELECT feed_id, date, landed_at, CharCode, Nominal, Value FROM corrections
), flagged AS (
  SELECT *, replace(Value, ',', '.') AS vtext,
    coalesce(Value IS NOT NULL AND (
        NOT regexp_full_match(vtext, '[+-]?[0-9]+([.][0-9]+)?')
        OR TRY_CAST(vtext AS DECIMAL(38, 10)) IS NULL
        OR abs(TRY_CAST(vtext AS DECIMAL(38, 10))) > 999999.9999), false)
    OR coalesce(Nominal IS NOT NULL AND NOT (
        regexp_full_match(Nominal, '[0-9]+') AND coalesce(TRY_CAST(Nominal AS INTEGER) > 0, false)), false)
    OR count(*) OVER (PARTITION BY feed_id, date, landed_at, CharCode) > 1 AS bad
  FROM landed WHERE CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')
), passing AS (
  SELECT feed_id, date, landed_at, lead(landed_at) OVER (PARTITION BY feed_id, date ORDER BY landed_at) AS valid_to,
    min(landed_at) OVER (PARTITION BY feed_id, date) AS first_landing
  FROM (SELECT DISTINCT feed_id, date, landed_at FROM landed)
  ANTI JOIN (SELECT * FROM flagged WHERE bad) USING (feed_id, date, landed_at)
), typed AS (
  SELECT f.feed_id, f.date AS rate_date, f.CharCode AS char_code, CAST(f.Nominal AS INTEGER) AS nominal,
    CAST(f.vtext AS DECIMAL(10, 4)) AS value, p.landed_at AS valid_from, p.valid_to
  FROM flagged f JOIN passing p USING (feed_id, date, landed_at)
), versions AS (
  SELECT feed_id, rate_date, char_code, nominal, value,
    CASE WHEN nominal <> 0 THEN
      CAST(CAST(((2 * CAST(value * 10000 AS BIGINT) + nominal) // (2 * nominal)) AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(10, 4))
    END AS rate_per_unit, valid_from, valid_to
  FROM typed
  UNION ALL
  SELECT r.feed_id, r.rate_date, r.char_code, r.nominal, r.value, r.rate_per_unit, r.loaded_at, f.first_landing
  FROM rates r LEFT JOIN (SELECT DISTINCT feed_id, date, first_landing FROM passing) f ON r.feed_id = f.feed_id AND r.rate_date = f.date
  WHERE f.first_landing IS NULL OR r.loaded_at < f.first_landing
), marked AS (
  SELECT *, CASE WHEN lag(valid_to) OVER w = valid_from AND lag(nominal) OVER w IS NOT DISTINCT FROM nominal
    AND lag(value) OVER w IS NOT DISTINCT FROM value AND lag(rate_per_unit) OVER w IS NOT DISTINCT FROM rate_per_unit
    THEN 0 ELSE 1 END AS starts
  FROM versions WINDOW w AS (PARTITION BY feed_id, rate_date, char_code ORDER BY valid_from)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY feed_id, rate_date, char_code ORDER BY valid_from) AS stretch FROM marked
)
SELECT feed_id, rate_date, char_code, any_value(nominal) AS nominal, any_value(value) AS value,
  any_value(rate_per_unit) AS rate_per_unit, min(valid_from) AS valid_from,
  CASE WHEN bool_or(valid_to IS NULL) THEN NULL ELSE max(valid_to) END AS valid_to
FROM numbered GROUP BY feed_id, rate_date, char_code, stretch
