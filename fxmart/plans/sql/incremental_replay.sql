-- Replay of the incremental volatility run for each day of June 2024, newest run per key (DuckDB).
WITH runs AS (
  SELECT CAST(d.day AS DATE) AS run_day FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) AS d(day)
), r AS (
  SELECT run_day, feed_id, char_code, rate_date, rate_per_unit, CAST(rate_per_unit * 10000 AS BIGINT) AS i
  FROM rates JOIN runs ON rate_date BETWEEN run_day - 30 AND run_day
), l AS (
  SELECT *, lag(rate_per_unit) OVER w AS prev, lag(i) OVER w AS prev_i
  FROM r WINDOW w AS (PARTITION BY run_day, feed_id, char_code ORDER BY rate_date)
), ret AS (
  SELECT *,
    CASE WHEN prev_i <> 0 THEN ((i * 10000) // prev_i - 10000) * 0.01 END AS pct,
    CASE WHEN prev_i <> 0 THEN rate_per_unit - prev END AS abs_ret
  FROM l
), s AS (
  SELECT *, count(*) OVER f AS n, avg(CAST(rate_per_unit AS DOUBLE)) OVER f AS ravg,
    stddev_pop(CAST(pct AS DOUBLE)) OVER f AS vol, avg(CAST(pct AS DOUBLE)) OVER f AS aret
  FROM ret WINDOW f AS (PARTITION BY run_day, feed_id, char_code ORDER BY rate_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), out AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, char_code, rate_date ORDER BY run_day DESC) AS newest
  FROM s WHERE n = 30
)
SELECT feed_id, char_code AS currency_code, rate_date, rate_per_unit, pct AS daily_return_pct,
  abs_ret AS daily_return_abs, ravg AS rolling_avg_30d, vol AS rolling_volatility_30d, aret AS rolling_avg_return_30d,
  (pct - aret) / nullif(vol, 0) AS z_score, abs((pct - aret) / nullif(vol, 0)) > 2 AS is_anomaly
FROM out WHERE newest = 1
