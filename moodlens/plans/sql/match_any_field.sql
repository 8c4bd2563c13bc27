-- match_any_field: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
), m AS (SELECT a.record_id, d.label, regexp_matches(lower(replace(themes, 'İ', 'i')), d.pattern) AS in_themes, regexp_matches(lower(replace(organizations, 'İ', 'i')), d.pattern) AS in_orgs, regexp_matches(lower(replace(names, 'İ', 'i')), d.pattern) AS in_names, regexp_matches(lower(replace(persons, 'İ', 'i')), d.pattern) AS in_persons, regexp_matches(lower(replace(extras, 'İ', 'i')), d.pattern) AS in_extras, regexp_matches(lower(replace(url, 'İ', 'i')), d.pattern) AS in_url FROM articles a CROSS JOIN gdict d)
SELECT record_id, label, in_themes, in_orgs, in_names, in_persons, in_extras, in_url FROM m WHERE coalesce(in_themes, false) OR coalesce(in_orgs, false) OR coalesce(in_names, false) OR coalesce(in_persons, false) OR coalesce(in_extras, false) OR coalesce(in_url, false)
