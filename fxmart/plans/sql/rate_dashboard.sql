-- Latest rate of each series, its changes over a week, a month and a year, and its yearly range (DuckDB).
WITH r AS (
  SELECT feed_id, char_code, rate_date, rate_per_unit, CAST(rate_per_unit * 10000 AS BIGINT) AS i,
    max(rate_date) OVER (PARTITION BY feed_id, char_code) AS last
  FROM rates WHERE rate_per_unit IS NOT NULL
), s AS (
  SELECT feed_id, char_code, max(last) AS rate_date, arg_max(rate_per_unit, rate_date) AS rate_per_unit,
    arg_max(i, rate_date) AS i,
    arg_max(i, rate_date) FILTER (WHERE rate_date <= last - 7) AS i7,
    arg_max(i, rate_date) FILTER (WHERE rate_date <= last - 30) AS i30,
    arg_max(i, rate_date) FILTER (WHERE rate_date <= last - 365) AS i365,
    min(rate_per_unit) FILTER (WHERE rate_date >= last - 364) AS low_365d,
    max(rate_per_unit) FILTER (WHERE rate_date >= last - 364) AS high_365d
  FROM r GROUP BY ALL
)
SELECT s.feed_id, f.feed_name, s.char_code AS currency_code, c.name AS currency_name, s.rate_date, s.rate_per_unit,
  CASE WHEN i7 <> 0 THEN ((i * 10000) // i7 - 10000) * 0.01 END AS change_7d_pct,
  CASE WHEN i30 <> 0 THEN ((i * 10000) // i30 - 10000) * 0.01 END AS change_30d_pct,
  CASE WHEN i365 <> 0 THEN ((i * 10000) // i365 - 10000) * 0.01 END AS change_365d_pct,
  low_365d, high_365d
FROM s LEFT JOIN feeds f USING (feed_id) LEFT JOIN currencies c ON c.char_code = s.char_code
