-- Monthly OHLC roll-up of rates (DuckDB); the mean is rounded half-to-even in integer ticks.
WITH r AS (
  SELECT feed_id, char_code, rate_date, rate_per_unit,
    CAST(rate_per_unit * 10000 AS BIGINT) AS i,
    CAST(date_trunc('month', rate_date) AS DATE) AS m
  FROM rates
), g AS (
  SELECT feed_id, char_code, m,
    arg_min(rate_per_unit, rate_date) FILTER (WHERE rate_per_unit IS NOT NULL) AS open_rate,
    arg_max(rate_per_unit, rate_date) FILTER (WHERE rate_per_unit IS NOT NULL) AS close_rate,
    min(rate_per_unit) AS min_rate, max(rate_per_unit) AS max_rate,
    CAST(sum(i) AS BIGINT) AS s, count(i) AS n, count(*) AS days_count
  FROM r GROUP BY feed_id, char_code, m
)
SELECT feed_id, char_code AS currency_code, m AS month_start, CAST(last_day(m) AS DATE) AS month_end,
  open_rate, close_rate, min_rate, max_rate,
  CASE WHEN n > 0 THEN CAST(s // n + CASE WHEN 2 * (s % n) > n OR (2 * (s % n) = n AND (s // n) % 2 = 1)
    THEN 1 ELSE 0 END AS DECIMAL(18, 0)) * 0.0001 END AS avg_rate,
  days_count
FROM g
