-- Payments without a currency, an amount or a rate on or before their day (DuckDB).
WITH first_rates AS (
  SELECT feed_id, char_code, min(rate_date) AS first_day FROM rates WHERE rate_per_unit IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT p.*, CASE WHEN p.char_code IS NULL THEN 'no currency' WHEN p.amount IS NULL THEN 'no amount' ELSE 'no rate yet' END AS problem
FROM payments p LEFT JOIN first_rates f ON p.feed_id = f.feed_id AND p.char_code = f.char_code AND p.pay_date >= f.first_day
WHERE p.amount IS NULL OR f.first_day IS NULL
