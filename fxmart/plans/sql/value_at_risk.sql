-- Losses of accounts' latest holdings, had each past day's rate moves come again (DuckDB).
WITH r AS (SELECT * FROM rates WHERE rate_per_unit IS NOT NULL),
p AS (SELECT DISTINCT * FROM payments WHERE amount IS NOT NULL AND char_code IS NOT NULL),
booked AS (
  SELECT p.* FROM p ASOF JOIN r ON p.feed_id = r.feed_id AND p.char_code = r.char_code AND p.pay_date >= r.rate_date
), latest AS (
  SELECT feed_id, char_code, last_day(max(rate_date)) AS month_end, arg_max(rate_per_unit, rate_date) AS closing_rate
  FROM r GROUP BY ALL
), held AS (
  SELECT b.feed_id, b.account_id, b.char_code, CAST(sum(b.amount) AS DECIMAL(24,2)) * any_value(l.closing_rate) AS holding
  FROM booked b JOIN latest l ON b.feed_id = l.feed_id AND b.char_code = l.char_code AND b.pay_date <= l.month_end
  GROUP BY ALL
), pairs AS (
  SELECT feed_id, char_code, rate_date, CAST(rate_per_unit * 10000 AS BIGINT) AS rate,
    CAST(lag(rate_per_unit) OVER (PARTITION BY feed_id, char_code ORDER BY rate_date) * 10000 AS BIGINT) AS prev
  FROM rates
), moves AS (
  SELECT feed_id, char_code, rate_date, (rate * 10000 // prev - 10000) / 100.0 AS pct FROM pairs WHERE rate IS NOT NULL AND prev <> 0
), losses AS (
  SELECT h.feed_id, h.account_id, m.rate_date, -sum(CAST(h.holding AS DOUBLE) * m.pct / 100) AS loss
  FROM held h JOIN moves m ON h.feed_id = m.feed_id AND h.char_code = m.char_code GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, account_id ORDER BY loss DESC) AS place,
    count(*) OVER (PARTITION BY feed_id, account_id) AS n
  FROM losses
), worst AS (
  SELECT feed_id, account_id, any_value(n) AS scenarios, min(loss) AS var_99, avg(loss) AS shortfall_99
  FROM ranked WHERE place <= (n + 99) // 100 GROUP BY ALL
), totals AS (SELECT feed_id, account_id, sum(holding) AS holdings_base FROM held GROUP BY ALL)
SELECT feed_id, account_id, holdings_base, scenarios, var_99, shortfall_99 FROM worst JOIN totals USING (feed_id, account_id)
