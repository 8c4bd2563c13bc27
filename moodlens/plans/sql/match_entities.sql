-- match_entities: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH u AS (SELECT record_id, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text FROM articles)
SELECT u.record_id, c.label, c.ticker, u.tone FROM u JOIN companies c ON regexp_matches(u.text, c.pattern) AND (NOT c.needs_context OR regexp_matches(u.text, (SELECT pattern FROM match_rules WHERE rule = 'context') || '|\b' || lower(c.ticker) || '\b'))
