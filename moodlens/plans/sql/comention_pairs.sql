-- comention_pairs: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH hist AS (
    SELECT record_id, url, source, CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END AS record_time, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text
    FROM articles WHERE (CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) IS NOT NULL AND coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false)
), u AS (SELECT * FROM hist WHERE scope IS NOT NULL AND tone BETWEEN -15 AND 15), rows AS (SELECT row_number() OVER () AS rid, * FROM u),
h AS (SELECT r.rid, r.scope, r.tone, c.label FROM rows r JOIN companies c ON regexp_matches(r.text, c.pattern)
      AND (NOT c.needs_context OR regexp_matches(r.text, (SELECT pattern FROM match_rules WHERE rule = 'context') || '|\b' || lower(c.ticker) || '\b')))
SELECT a.scope, a.label AS label_a, b.label AS label_b, count(*) AS n_rows, avg(a.tone) AS avg_tone
FROM h a JOIN h b ON a.rid = b.rid AND a.label < b.label GROUP BY ALL
