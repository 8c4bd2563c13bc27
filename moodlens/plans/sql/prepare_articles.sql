-- prepare_articles: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT record_id, partition_date, CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END AS record_time, substr(record_id, 1, 14) BETWEEN '20250914070000' AND '20250915070000' AS in_window,
       CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, coalesce(CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END BETWEEN -15 AND 15, false) AS kept, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text, coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false) AS on_topic,
       CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, source, url
FROM articles WHERE partition_date BETWEEN DATE '2025-09-14' AND DATE '2025-09-15'
