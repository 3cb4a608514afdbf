-- Key violations of the rates table (DuckDB).
WITH g AS (SELECT feed_id, rate_date, char_code, count(*) AS rows FROM rates GROUP BY ALL)
SELECT 'duplicate_key' AS kind, * FROM g
  WHERE rows > 1 AND feed_id IS NOT NULL AND rate_date IS NOT NULL AND char_code IS NOT NULL
UNION ALL
SELECT 'null_key', * FROM g WHERE feed_id IS NULL OR rate_date IS NULL OR char_code IS NULL
UNION ALL
SELECT 'orphan_code', * FROM g
  WHERE char_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM currencies c WHERE c.char_code = g.char_code)
