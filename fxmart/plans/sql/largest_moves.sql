-- The ten largest absolute daily percent returns per currency across feeds (DuckDB).
WITH l AS (
  SELECT feed_id, char_code, rate_date, rate_per_unit,
    CAST(rate_per_unit * 10000 AS BIGINT) AS i,
    lag(rate_per_unit) OVER w AS prev_rate,
    lag(CAST(rate_per_unit * 10000 AS BIGINT)) OVER w AS prev_i
  FROM rates WINDOW w AS (PARTITION BY feed_id, char_code ORDER BY rate_date)
), r AS (
  SELECT *, ((i * 10000) // prev_i - 10000) * 0.01 AS pct FROM l WHERE prev_i <> 0 AND i IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY char_code ORDER BY abs(pct) DESC, feed_id, rate_date) AS rk FROM r
)
SELECT char_code AS currency_code, CAST(rk AS INTEGER) AS rank, feed_id, rate_date, rate_per_unit, prev_rate,
  pct AS daily_return_pct
FROM k WHERE rk <= 10
