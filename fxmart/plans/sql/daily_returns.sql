-- Every rates row with its previous observation and truncated daily returns (DuckDB).
WITH l AS (
  SELECT feed_id, char_code, rate_date, rate_per_unit,
    CAST(rate_per_unit * 10000 AS BIGINT) AS i,
    lag(rate_per_unit) OVER w AS prev_rate, lag(rate_date) OVER w AS prev_date,
    lag(CAST(rate_per_unit * 10000 AS BIGINT)) OVER w AS prev_i
  FROM rates WINDOW w AS (PARTITION BY feed_id, char_code ORDER BY rate_date)
)
SELECT feed_id, char_code AS currency_code, rate_date, rate_per_unit, prev_date, prev_rate,
  CASE WHEN prev_i <> 0 THEN ((i * 10000) // prev_i - 10000) * 0.01 END AS daily_return_pct,
  CASE WHEN prev_i <> 0 THEN rate_per_unit - prev_rate END AS daily_return_abs,
  CAST(rate_date - prev_date AS INTEGER) AS gap_days
FROM l
