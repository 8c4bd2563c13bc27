-- validate_articles: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone FROM articles)
SELECT partition_date, count(*) AS n_rows,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE tone_raw IS NULL OR tone_raw = '') AS n_no_tone,
       count(*) FILTER (WHERE tone_raw <> '' AND tone IS NULL) AS n_bad_tone,
       count(*) FILTER (WHERE tone IS NOT NULL AND NOT tone BETWEEN -15 AND 15) AS n_out_of_range,
       count(*) FILTER (WHERE source IS NULL) AS n_no_source,
       count(*) FILTER (WHERE themes IS NULL OR themes = '') AS n_no_themes,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles a2 WHERE a2.partition_date = v.partition_date)) AS n_repeats
FROM v GROUP BY partition_date
