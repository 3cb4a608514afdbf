-- Quoted codes missing from the currency dimension (DuckDB).
SELECT CharCode AS char_code, count(*) AS rows, count(DISTINCT feed_id) AS feeds,
  min(date) AS first_date, max(date) AS last_date
FROM raw_quotes r
WHERE CharCode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM currencies c WHERE c.char_code = r.CharCode)
GROUP BY CharCode
