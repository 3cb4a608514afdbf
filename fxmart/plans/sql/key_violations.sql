-- Repeated (feed, day, code) keys among kept-currency raw rows (DuckDB).
SELECT feed_id, date, CharCode AS char_code, count(*) AS rows, count(DISTINCT Value) AS distinct_values
FROM raw_quotes WHERE CharCode IN ('USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY')
GROUP BY ALL HAVING count(*) > 1
