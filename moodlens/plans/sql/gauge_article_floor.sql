-- gauge_article_floor: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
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
), ks AS (
    SELECT u.scope, d.label, avg(u.tone) AS tone_avg, count(*) AS n_articles
    FROM u JOIN gdict d ON regexp_matches(u.text, d.pattern)
    GROUP BY u.scope, d.label
), g AS (SELECT sc.scope,
       round_even(avg(CASE WHEN ks.n_articles >= 3 THEN ks.tone_avg END) * 100, 0) / 100 + 0.0 AS current,
       coalesce(sum(ks.n_articles), 0)::BIGINT AS n_articles,
       count(CASE WHEN ks.n_articles >= 3 THEN 1 END)::BIGINT AS n_keywords,
       count(ks.label)::BIGINT AS n_keywords_total
FROM (VALUES ('TR'), ('G20')) sc(scope) LEFT JOIN ks USING (scope)
GROUP BY sc.scope)
SELECT scope, current, n_articles, n_articles >= 30 AND current IS NOT NULL AS shown,
       CASE WHEN n_articles >= 30 AND current IS NOT NULL THEN current END AS current_shown FROM g
