-- Feed-days first landed more than two days after the requested day (DuckDB, UTC dates).
SELECT feed_id, date, min(landed_at) AS landed_at,
  CAST(CAST(timezone('UTC', min(landed_at)) AS DATE) - date AS INTEGER) AS lag_days, count(*) AS rows
FROM raw_quotes GROUP BY feed_id, date
HAVING CAST(timezone('UTC', min(landed_at)) AS DATE) - date > 2
