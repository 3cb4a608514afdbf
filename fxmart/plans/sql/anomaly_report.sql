-- Anomalies of the volatility mart with feed and currency names (DuckDB).
WITH r AS (
  SELECT feed_id, char_code, rate_date, rate_per_unit, CAST(rate_per_unit * 10000 AS BIGINT) AS i FROM rates
), l AS (
  SELECT *, lag(i) OVER w AS prev_i FROM r WINDOW w AS (PARTITION BY feed_id, char_code ORDER BY rate_date)
), ret AS (
  SELECT *, CASE WHEN prev_i <> 0 THEN ((i * 10000) // prev_i - 10000) * 0.01 END AS pct FROM l
), s AS (
  SELECT *, count(*) OVER f AS n, stddev_pop(CAST(pct AS DOUBLE)) OVER f AS vol, avg(CAST(pct AS DOUBLE)) OVER f AS aret
  FROM ret WINDOW f AS (PARTITION BY feed_id, char_code ORDER BY rate_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), z AS (SELECT *, (pct - aret) / nullif(vol, 0) AS z_score FROM s WHERE n = 30)
SELECT z.feed_id, f.feed_name, z.char_code AS currency_code, c.name AS currency_name, z.rate_date,
  z.rate_per_unit, z.pct AS daily_return_pct, z.z_score
FROM z LEFT JOIN feeds f USING (feed_id) LEFT JOIN currencies c ON c.char_code = z.char_code
WHERE abs(z.z_score) > 2
