-- ambiguous_context_effect: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH usable AS (
    SELECT record_id, url, source, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text, coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false) AS on_topic
    FROM articles
    WHERE partition_date BETWEEN DATE '2025-09-14' AND DATE '2025-09-15' AND substr(record_id, 1, 14) BETWEEN '20250914070000' AND '20250915070000'
), u AS (
    SELECT * FROM usable WHERE scope IS NOT NULL AND tone BETWEEN -15 AND 15 AND on_topic
), h AS (
    SELECT u.scope, c.label, regexp_matches(u.text, (SELECT pattern FROM match_rules WHERE rule = 'context') || '|\b' || lower(c.ticker) || '\b') AS ok
    FROM u JOIN companies c ON c.needs_context AND regexp_matches(u.text, c.pattern)
)
SELECT scope, label, count(*) AS n_pattern, count(*) FILTER (WHERE ok) AS n_with_context,
       count(*) - count(*) FILTER (WHERE ok) AS n_removed, count(*) FILTER (WHERE ok) / count(*) AS share_kept
FROM h GROUP BY ALL
