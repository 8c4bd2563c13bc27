-- match_keywords: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
), a AS (SELECT record_id, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text FROM articles)
SELECT a.record_id, d.label, a.tone FROM a JOIN gdict d ON regexp_matches(a.text, d.pattern)
