-- Landing rows of January 2025 (DuckDB).
SELECT * FROM raw_quotes WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
