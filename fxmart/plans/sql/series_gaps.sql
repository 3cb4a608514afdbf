-- Calendar gaps between consecutive rows of each rates series (DuckDB).
WITH l AS (
  SELECT feed_id, char_code, rate_date,
    lag(rate_date) OVER (PARTITION BY feed_id, char_code ORDER BY rate_date) AS prev_date
  FROM rates
)
SELECT feed_id, char_code AS currency_code, prev_date + 1 AS gap_start, rate_date - 1 AS gap_end,
  CAST(rate_date - prev_date - 1 AS INTEGER) AS missing_days
FROM l WHERE rate_date - prev_date > 1
