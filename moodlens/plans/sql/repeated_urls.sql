-- repeated_urls: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT url, count(DISTINCT record_id) AS n_records, count(*) AS n_rows, min(CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) AS first_seen,
       max(CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) AS last_seen, count(DISTINCT source) AS n_sources
FROM articles WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT record_id) >= 2
