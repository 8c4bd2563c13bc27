-- company_first_seen: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH u AS (SELECT record_id, CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END AS record_time, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text FROM articles WHERE (CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) IS NOT NULL),
h AS (SELECT u.record_id, u.record_time, c.label FROM u JOIN companies c ON regexp_matches(u.text, c.pattern) AND (NOT c.needs_context OR regexp_matches(u.text, (SELECT pattern FROM match_rules WHERE rule = 'context') || '|\b' || lower(c.ticker) || '\b')))
SELECT label, min(record_time) AS first_seen, max(record_time) AS last_seen,
       arg_min(record_id, (record_time, record_id)) AS first_record_id,
       count(DISTINCT record_time::DATE) AS n_days, count(*) AS n_hits
FROM h GROUP BY label
