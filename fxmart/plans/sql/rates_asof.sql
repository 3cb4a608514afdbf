-- The rate in effect on every calendar day of each series, by an as-of join (DuckDB).
WITH q AS (
  SELECT feed_id, char_code, rate_date, rate_per_unit FROM rates WHERE rate_per_unit IS NOT NULL
), spans AS (
  SELECT feed_id, char_code, min(rate_date) AS first_day, max(rate_date) AS last_day FROM q GROUP BY ALL
), days AS (
  SELECT feed_id, char_code, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
)
SELECT d.feed_id, d.char_code AS currency_code, d.day, q.rate_per_unit, q.rate_date AS published_on
FROM days d ASOF JOIN q ON d.feed_id = q.feed_id AND d.char_code = q.char_code AND d.day >= q.rate_date
