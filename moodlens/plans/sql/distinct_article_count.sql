-- distinct_article_count: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
), usable AS (
    SELECT record_id, url, source, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text, coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false) AS on_topic
    FROM articles
    WHERE partition_date BETWEEN DATE '2025-09-14' AND DATE '2025-09-15' AND substr(record_id, 1, 14) BETWEEN '20250914070000' AND '20250915070000'
), u AS (
    SELECT * FROM usable WHERE scope IS NOT NULL AND tone BETWEEN -15 AND 15 AND on_topic
), rows AS (SELECT row_number() OVER () AS rid, * FROM u),
h AS (SELECT r.rid, r.scope, r.record_id, r.url FROM rows r JOIN gdict d ON regexp_matches(r.text, d.pattern)),
agg AS (SELECT scope, count(*) AS n_hits, count(DISTINCT rid) AS n_rows, count(DISTINCT record_id) AS n_records,
               count(DISTINCT url) AS n_urls FROM h GROUP BY scope)
SELECT sc.scope, coalesce(n_hits, 0)::BIGINT AS n_hits, coalesce(n_rows, 0)::BIGINT AS n_rows,
       coalesce(n_records, 0)::BIGINT AS n_records, coalesce(n_urls, 0)::BIGINT AS n_urls
FROM (VALUES ('TR'), ('G20')) sc(scope) LEFT JOIN agg USING (scope)
