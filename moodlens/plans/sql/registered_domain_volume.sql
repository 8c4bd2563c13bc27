-- registered_domain_volume: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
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
)
SELECT domain, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false)) AS n_on_topic, count(DISTINCT source) AS n_sources,
       min(CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) AS first_seen, max(CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) AS last_seen
FROM dom GROUP BY domain
