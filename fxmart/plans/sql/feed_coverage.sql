-- Per registered feed: landed and loaded history (DuckDB).
WITH raw AS (
  SELECT feed_id, count(*) AS raw_rows, count(DISTINCT date) AS raw_days, min(date) AS first_raw_date,
    max(date) AS last_raw_date, count(DISTINCT CharCode) AS codes
  FROM raw_quotes GROUP BY feed_id
), loaded AS (SELECT feed_id, count(DISTINCT rate_date) AS rates_days FROM rates GROUP BY feed_id)
SELECT f.feed_id, coalesce(raw_rows, 0) AS raw_rows, coalesce(raw_days, 0) AS raw_days,
  first_raw_date, last_raw_date, coalesce(codes, 0) AS codes, coalesce(rates_days, 0) AS rates_days
FROM feeds f LEFT JOIN raw USING (feed_id) LEFT JOIN loaded USING (feed_id)
