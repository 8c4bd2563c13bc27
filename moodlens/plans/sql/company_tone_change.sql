-- company_tone_change: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH hist AS (
    SELECT record_id, url, source, CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END AS record_time, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text
    FROM articles WHERE (CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) IS NOT NULL AND coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false)
), u AS (SELECT * FROM hist WHERE scope IS NOT NULL AND tone BETWEEN -15 AND 15), hits0 AS (
    SELECT u.record_id, u.url, u.source, u.record_time, u.scope, u.tone, c.label FROM u JOIN companies c ON regexp_matches(u.text, c.pattern) AND (NOT c.needs_context OR regexp_matches(u.text, (SELECT pattern FROM match_rules WHERE rule = 'context') || '|\b' || lower(c.ticker) || '\b'))
), hits_h AS (
    SELECT *, regexp_extract(lower(replace(url, 'İ', 'i')), '^(?:[^:/?#]*://)?([^/?#:]*)', 1) AS _host, row_number() OVER () AS _rn FROM hits0
), hits_k AS (
    SELECT h._rn, max(len(string_split(s.suffix, '.'))) AS _k
    FROM hits_h h JOIN suffixes s ON h._host = s.suffix OR ends_with(h._host, '.' || s.suffix)
    GROUP BY h._rn
), hits AS (
    SELECT h.*, CASE WHEN len(string_split(h._host, '.')) > k._k
        THEN array_to_string(list_slice(string_split(h._host, '.'), len(string_split(h._host, '.')) - k._k,
                                        len(string_split(h._host, '.'))), '.') END AS domain
    FROM hits_h h LEFT JOIN hits_k k USING (_rn)
), d AS (
    SELECT record_time::DATE AS day, scope, label, avg(tone) AS avg_tone FROM hits GROUP BY ALL
)
SELECT d.day, d.scope, d.label, d.avg_tone, p.avg_tone AS prev_avg_tone, d.avg_tone - p.avg_tone AS change
FROM d LEFT JOIN d p ON p.scope = d.scope AND p.label = d.label AND p.day = d.day - INTERVAL 1 DAY
