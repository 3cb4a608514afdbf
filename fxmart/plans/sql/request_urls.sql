-- Request URLs for every active feed and day of December 2026 (DuckDB).
SELECT f.feed_id, CAST(d.day AS DATE) AS day, f.base_url || '?date_req=' || strftime(d.day, '%d/%m/%Y') AS url
FROM feeds f, range(DATE '2026-12-01', DATE '2027-01-01', INTERVAL 1 DAY) AS d(day)
WHERE f.active_from <= CAST(d.day AS DATE) AND (f.retired_on IS NULL OR CAST(d.day AS DATE) < f.retired_on)
