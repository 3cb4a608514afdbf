-- Payments per feed and day in the feed's base currency, at the latest rate up to that day (DuckDB).
WITH p AS (
  SELECT CAST(ts AS DATE) AS pay_date, value,
    ['USD', 'EUR', 'GBP', 'CNY', 'JPY', 'CHF', 'HKD', 'TRY'][((user_id % 8) + 8) % 8 + 1] AS char_code
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND isfinite(value)
), each AS (
  SELECT f.feed_id, p.pay_date, p.char_code, p.value FROM (SELECT DISTINCT feed_id FROM rates) f, p
), r AS (
  SELECT feed_id, char_code, rate_date, CAST(rate_per_unit AS DOUBLE) AS rate FROM rates WHERE rate_per_unit IS NOT NULL
)
SELECT e.feed_id, e.pay_date, count(*) AS payments, count(r.rate) AS converted, sum(e.value * r.rate) AS amount_base
FROM each e ASOF LEFT JOIN r ON e.feed_id = r.feed_id AND e.char_code = r.char_code AND e.pay_date >= r.rate_date
GROUP BY ALL
