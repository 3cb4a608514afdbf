"""fxmart: daily exchange-rate pipelines as Spark DataFrame jobs.

The package turns published XML rate documents into a typed ``rates`` table
and two marts (weekly OHLC and daily volatility), with the checks, reports and
incremental loaders a data team needs around them.

Layout:

* ``functions`` -- Column-level helpers (quote parsing, returns, dates).
* ``operators`` -- DataFrame-level building blocks (filters, windows,
  aggregates, quality checks, table storage).
* ``sources``   -- reading and writing tables, XML documents, HTTP, JDBC.
* ``plans``     -- end-to-end jobs; each ``*_job(spark, root)`` reads the
  tables under ``root`` and returns its result as a DataFrame.
* ``streaming`` -- Structured Streaming versions of the loaders and marts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
