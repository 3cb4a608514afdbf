-- Cross rates between every ordered pair of codes of one feed and day (DuckDB).
SELECT a.feed_id, a.rate_date, a.char_code AS base_code, b.char_code AS quote_code,
  CAST(a.rate_per_unit AS DOUBLE) / CAST(b.rate_per_unit AS DOUBLE) AS cross_rate
FROM rates a JOIN rates b USING (feed_id, rate_date)
WHERE a.char_code <> b.char_code AND a.rate_per_unit > 0 AND b.rate_per_unit > 0
