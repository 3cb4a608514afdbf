-- Balances of accounts at every month's closing rate (DuckDB).
WITH r AS (SELECT * FROM rates WHERE rate_per_unit IS NOT NULL),
p AS (SELECT DISTINCT * FROM payments WHERE amount IS NOT NULL AND char_code IS NOT NULL),
booked AS (
  SELECT p.*, p.amount * r.rate_per_unit AS cost
  FROM p ASOF JOIN r ON p.feed_id = r.feed_id AND p.char_code = r.char_code AND p.pay_date >= r.rate_date
), closing AS (
  SELECT feed_id, char_code, last_day(rate_date) AS month_end, arg_max(rate_per_unit, rate_date) AS closing_rate
  FROM r GROUP BY ALL
), t AS (
  SELECT c.feed_id, b.account_id, c.char_code AS currency_code, c.month_end, c.closing_rate,
    CAST(sum(b.amount) AS DECIMAL(24,2)) AS balance, sum(b.cost) AS cost_base
  FROM closing c JOIN booked b ON b.feed_id = c.feed_id AND b.char_code = c.char_code AND b.pay_date <= c.month_end
  GROUP BY ALL
)
SELECT *, balance * closing_rate AS value_base, balance * closing_rate - cost_base AS gain_base FROM t
