-- The eight kept codes with their display names as stored (DuckDB).
SELECT k.char_code, c.name
FROM (VALUES ('USD'), ('EUR'), ('GBP'), ('CNY'), ('JPY'), ('CHF'), ('HKD'), ('TRY')) AS k(char_code)
LEFT JOIN currencies c ON c.char_code = k.char_code
