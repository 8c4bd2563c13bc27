-- backfill_reports: DuckDB SQL over views named after the tables; every partition date of the table.
WITH days AS (
    SELECT unnest(generate_series((SELECT min(partition_date) FROM articles)::TIMESTAMP,
                                  (SELECT max(partition_date) FROM articles)::TIMESTAMP, INTERVAL 1 DAY)) AS day
), slots AS (
    SELECT t.slot, t.kind, t.scope AS slot_scope, t.direction AS slot_direction, d.day + to_hours(t.hour) AS as_of
    FROM timetable t CROSS JOIN days d
), gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
), base AS (
    SELECT record_id, partition_date, url, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, CASE WHEN regexp_full_match(split_part(tone_raw, ',', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE)) THEN TRY_CAST(split_part(tone_raw, ',', 1) AS DOUBLE) END AS tone, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text, coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false) AS on_topic
    FROM articles WHERE (CASE WHEN regexp_full_match(substr(record_id, 1, 14), '[0-9]{14}') THEN try_strptime(substr(record_id, 1, 14), '%Y%m%d%H%M%S') END) IS NOT NULL
), u0 AS (
    SELECT * FROM base WHERE scope IS NOT NULL AND tone BETWEEN -15 AND 15 AND on_topic
), u_h AS (
    SELECT *, regexp_extract(lower(replace(url, 'İ', 'i')), '^(?:[^:/?#]*://)?([^/?#:]*)', 1) AS _host, row_number() OVER () AS _rn FROM u0
), u_k AS (
    SELECT h._rn, max(len(string_split(s.suffix, '.'))) AS _k
    FROM u_h h JOIN suffixes s ON h._host = s.suffix OR ends_with(h._host, '.' || s.suffix)
    GROUP BY h._rn
), u AS (
    SELECT h.*, CASE WHEN len(string_split(h._host, '.')) > k._k
        THEN array_to_string(list_slice(string_split(h._host, '.'), len(string_split(h._host, '.')) - k._k,
                                        len(string_split(h._host, '.'))), '.') END AS domain
    FROM u_h h LEFT JOIN u_k k USING (_rn)
), gh AS (
    SELECT u.record_id, u.partition_date, u.scope, u.tone, d.label FROM u JOIN gdict d ON regexp_matches(u.text, d.pattern)
), gw AS (
    SELECT s.slot, s.as_of, gh.scope, gh.label, avg(gh.tone) AS tone_avg, count(*) AS n
    FROM slots s JOIN gh ON s.kind = 'gauge' AND substr(gh.record_id, 1, 14) BETWEEN strftime(s.as_of - INTERVAL 24 HOUR, '%Y%m%d%H%M%S') AND strftime(s.as_of, '%Y%m%d%H%M%S') AND gh.partition_date BETWEEN (s.as_of - INTERVAL 24 HOUR)::DATE AND s.as_of::DATE
    GROUP BY ALL
), gauge0 AS (
    SELECT s.slot, s.as_of, sc.scope,
           round_even(avg(CASE WHEN gw.n >= 3 THEN gw.tone_avg END) * 100, 0) / 100 + 0.0 AS current,
           coalesce(sum(gw.n), 0)::BIGINT AS n_articles,
           count(CASE WHEN gw.n >= 3 THEN 1 END)::BIGINT AS n_keywords,
           count(gw.label)::BIGINT AS n_keywords_total
    FROM slots s CROSS JOIN (VALUES ('TR'), ('G20')) sc(scope)
    LEFT JOIN gw ON gw.slot = s.slot AND gw.as_of = s.as_of AND gw.scope = sc.scope
    WHERE s.kind = 'gauge'
    GROUP BY s.slot, s.as_of, sc.scope
), gauge AS (
    SELECT *, (CASE WHEN current <= -3 THEN 1 WHEN current <= -1 THEN 2 WHEN current <= 1 THEN 3 WHEN current <= 3 THEN 4
                    WHEN current IS NOT NULL THEN 5 END)::INTEGER AS band,
           greatest(-10.0, least(10.0, coalesce(current, 0.0))) AS dial
    FROM gauge0
), eh AS (
    SELECT u.record_id, u.partition_date, u.scope, u.tone, u.domain, c.label FROM u JOIN companies c ON regexp_matches(u.text, c.pattern) AND (NOT c.needs_context OR regexp_matches(u.text, (SELECT pattern FROM match_rules WHERE rule = 'context') || '|\b' || lower(c.ticker) || '\b'))
), es AS (
    SELECT s.slot, s.as_of, eh.scope, eh.label, count(*) AS n_articles, avg(eh.tone) AS avg_tone,
           count(DISTINCT eh.domain) AS n_domains, max(eh.domain) AS top_domain
    FROM slots s JOIN eh ON s.kind = 'ranking' AND eh.scope = s.slot_scope AND substr(eh.record_id, 1, 14) BETWEEN strftime(s.as_of - INTERVAL 24 HOUR, '%Y%m%d%H%M%S') AND strftime(s.as_of, '%Y%m%d%H%M%S') AND eh.partition_date BETWEEN (s.as_of - INTERVAL 24 HOUR)::DATE AND s.as_of::DATE
    GROUP BY ALL
), sup AS (SELECT * FROM es WHERE n_articles >= 2), cnt AS (
    SELECT slot, as_of, count(*) AS n_sup, count(*) FILTER (WHERE avg_tone >= 0) AS n_pos,
           count(*) FILTER (WHERE avg_tone < 0) AS n_neg
    FROM sup GROUP BY ALL
), st AS (
    SELECT s.slot, s.as_of, s.slot_scope AS scope, s.slot_direction AS direction, coalesce(c.n_sup, 0)::BIGINT AS n_supported,
           coalesce(CASE WHEN s.slot_direction = 'positive' THEN c.n_pos ELSE c.n_neg END, 0)::BIGINT AS n_candidates
    FROM slots s LEFT JOIN cnt c USING (slot, as_of) WHERE s.kind = 'ranking'
), st2 AS (
    SELECT *, n_supported < 3 OR n_candidates < 3 AS skipped,
           CASE WHEN n_supported < 3 THEN 'support' WHEN n_candidates < 3 THEN 'sign' END AS reason
    FROM st
), ranked AS (
    SELECT sup.*, CASE WHEN avg_tone >= 0 THEN 'positive' ELSE 'negative' END AS direction,
           row_number() OVER (PARTITION BY slot, as_of, CASE WHEN avg_tone >= 0 THEN 'positive' ELSE 'negative' END
                              ORDER BY CASE WHEN avg_tone >= 0 THEN -avg_tone ELSE avg_tone END, label)::INTEGER AS rank
    FROM sup
), reports AS (
    SELECT slot, 'gauge' AS kind, as_of, scope, NULL::VARCHAR AS direction, NULL::VARCHAR AS status, NULL::VARCHAR AS reason,
           NULL::BIGINT AS count, NULL::INTEGER AS rank, NULL::VARCHAR AS label, NULL::DOUBLE AS avg_tone, n_articles,
           NULL::BIGINT AS n_domains, NULL::VARCHAR AS top_domain, NULL::BOOLEAN AS single_source, current,
           n_keywords, n_keywords_total, band, dial
    FROM gauge
    UNION ALL
    SELECT s.slot, 'ranking', s.as_of, s.scope, s.direction, 'published', NULL, s.n_candidates, r.rank, r.label, r.avg_tone,
           r.n_articles, r.n_domains, r.top_domain, r.n_domains = 1 AND r.n_articles > 1, NULL, NULL, NULL, NULL, NULL
    FROM st2 s JOIN ranked r ON r.slot = s.slot AND r.as_of = s.as_of AND r.direction = s.direction AND r.rank <= 10
    WHERE NOT s.skipped
    UNION ALL
    SELECT slot, 'ranking', as_of, scope, direction, 'skipped', reason,
           CASE WHEN reason = 'support' THEN n_supported ELSE n_candidates END, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, NULL, NULL, NULL, NULL
    FROM st2 WHERE skipped
) SELECT * FROM reports
