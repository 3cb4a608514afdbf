-- Dates where a series (feed, code text) changes its nominal (DuckDB).
WITH d AS (
  SELECT feed_id, CharCode AS char_code, date, min(TRY_CAST(Nominal AS INTEGER)) AS nominal
  FROM raw_quotes
  WHERE CharCode IS NOT NULL AND regexp_full_match(Nominal, '[0-9]+') AND TRY_CAST(Nominal AS INTEGER) > 0
  GROUP BY ALL
), l AS (
  SELECT *, lag(nominal) OVER w AS old_nominal, lag(date) OVER w AS prev_date
  FROM d WINDOW w AS (PARTITION BY feed_id, char_code ORDER BY date)
)
SELECT feed_id, char_code, date, prev_date, old_nominal, nominal AS new_nominal
FROM l WHERE old_nominal <> nominal
