-- Each quote against the median of all feeds' quotes for the same base currency, code and day (DuckDB).
WITH q AS (
  SELECT r.feed_id, f.base_code, r.char_code, r.rate_date, r.rate_per_unit
  FROM rates r JOIN feeds f USING (feed_id) WHERE r.rate_per_unit > 0
), c AS (
  SELECT base_code, char_code, rate_date, quantile_disc(rate_per_unit, 0.5) AS consensus_rate, count(*) AS feeds
  FROM q GROUP BY ALL
)
SELECT q.feed_id, q.base_code, q.char_code AS currency_code, q.rate_date, q.rate_per_unit, c.consensus_rate, c.feeds,
  (CAST(q.rate_per_unit AS DOUBLE) / CAST(c.consensus_rate AS DOUBLE) - 1.0) * 100.0 AS deviation_pct,
  abs((CAST(q.rate_per_unit AS DOUBLE) / CAST(c.consensus_rate AS DOUBLE) - 1.0) * 100.0) > 5.0 AND c.feeds >= 3 AS is_outlier
FROM q JOIN c USING (base_code, char_code, rate_date)
