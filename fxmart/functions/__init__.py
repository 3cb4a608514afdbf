"""Column expressions: quote parsing and validation, returns, z-scores and calendar helpers."""
