-- The stored weekly mart as its latest version per key (DuckDB).
SELECT DISTINCT ON (feed_id, currency_code, week_start_date) *
FROM weekly_store ORDER BY feed_id, currency_code, week_start_date, version DESC
