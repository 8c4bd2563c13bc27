-- cross_field_matches: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
), a AS (SELECT *, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text FROM articles), m AS (
    SELECT d.label, coalesce(regexp_matches(a.text, d.pattern), false) AS t,
           coalesce(regexp_matches(lower(replace(a.themes, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(a.organizations, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(a.names, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(a.persons, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(a.extras, 'İ', 'i')), d.pattern), false) OR coalesce(regexp_matches(lower(replace(a.url, 'İ', 'i')), d.pattern), false) AS f
    FROM a CROSS JOIN gdict d
)
SELECT label, count(*) FILTER (WHERE t) AS n_text, count(*) FILTER (WHERE f) AS n_field,
       count(*) FILTER (WHERE t AND NOT f) AS n_cross FROM m GROUP BY label
