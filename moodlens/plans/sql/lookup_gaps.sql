-- lookup_gaps: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH dom_h AS (
    SELECT *, regexp_extract(lower(replace(url, 'İ', 'i')), '^(?:[^:/?#]*://)?([^/?#:]*)', 1) AS _host, row_number() OVER () AS _rn FROM articles
), dom_k AS (
    SELECT h._rn, max(len(string_split(s.suffix, '.'))) AS _k
    FROM dom_h h JOIN suffixes s ON h._host = s.suffix OR ends_with(h._host, '.' || s.suffix)
    GROUP BY h._rn
), dom AS (
    SELECT h.*, CASE WHEN len(string_split(h._host, '.')) > k._k
        THEN array_to_string(list_slice(string_split(h._host, '.'), len(string_split(h._host, '.')) - k._k,
                                        len(string_split(h._host, '.'))), '.') END AS domain
    FROM dom_h h LEFT JOIN dom_k k USING (_rn)
), pc AS (SELECT domain, (arg_min(countrycode, (-cnt, countrycode)) FILTER (WHERE countrycode IS NOT NULL)) AS countrycode, max(cnt) AS cnt
FROM outlets WHERE domain IS NOT NULL GROUP BY domain)
SELECT domain, count(*) AS n_rows, count(DISTINCT source) AS n_sources, min(source) AS example_source
FROM dom WHERE domain IS NOT NULL AND domain NOT IN (SELECT domain FROM pc) GROUP BY domain
