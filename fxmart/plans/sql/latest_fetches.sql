-- Per feed and requested day: fetch counts, latest fetch and lateness (DuckDB, UTC dates).
SELECT feed_id, date, count(*) AS fetches, count(*) FILTER (WHERE http_status = 200) AS ok_fetches,
  arg_max(doc_id, (fetched_at, doc_id)) AS latest_doc_id,
  arg_max(http_status, (fetched_at, doc_id)) AS latest_status,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  CAST(CAST(timezone('UTC', min(fetched_at)) AS DATE) - date AS INTEGER) AS fetch_lag_days
FROM rate_docs GROUP BY feed_id, date
