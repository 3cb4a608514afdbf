-- Correlation of daily returns for every two currencies of a feed (DuckDB).
WITH l AS (
  SELECT feed_id, char_code, rate_date, CAST(rate_per_unit * 10000 AS BIGINT) AS i,
    lag(CAST(rate_per_unit * 10000 AS BIGINT)) OVER (PARTITION BY feed_id, char_code ORDER BY rate_date) AS prev_i
  FROM rates
), r AS (
  SELECT feed_id, char_code, rate_date, CAST(((i * 10000) // prev_i - 10000) AS DOUBLE) AS move
  FROM l WHERE prev_i <> 0 AND i IS NOT NULL
)
SELECT a.feed_id, a.char_code AS code_a, b.char_code AS code_b, count(*) AS days,
  CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM r a JOIN r b ON a.feed_id = b.feed_id AND a.rate_date = b.rate_date AND a.char_code < b.char_code
GROUP BY ALL
