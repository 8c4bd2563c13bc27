-- coverage_funnel: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
), sc AS (SELECT *, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false) AS on_topic FROM articles WHERE partition_date BETWEEN DATE '2025-09-14' AND DATE '2025-09-15'), cnt AS (
    SELECT d.label, sc.scope, count(*) AS no_filter, count(*) FILTER (WHERE sc.on_topic) AS with_filter
    FROM sc JOIN gdict d ON coalesce(regexp_matches(lower(replace(sc.themes, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(sc.organizations, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(sc.names, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(sc.persons, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(sc.extras, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(sc.url, 'İ', 'i')), d.pattern), false) WHERE sc.scope IS NOT NULL GROUP BY d.label, sc.scope
)
SELECT d.label, coalesce(c.no_filter, 0)::BIGINT AS no_filter, coalesce(c.with_filter, 0)::BIGINT AS with_filter,
       CASE WHEN coalesce(c.no_filter, 0) > 0 THEN c.with_filter * 100.0 / c.no_filter END AS pct,
       coalesce(c.no_filter, 0) > 0 AND coalesce(c.with_filter, 0) = 0 AS all_lost
FROM gdict d LEFT JOIN cnt c ON c.label = d.label AND c.scope = 'TR'
