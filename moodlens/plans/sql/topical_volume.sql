-- topical_volume: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH sc AS (SELECT *, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope, coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false) AS on_topic FROM articles WHERE partition_date BETWEEN DATE '2025-09-14' AND DATE '2025-09-15') SELECT count(*) AS n FROM sc WHERE scope = 'TR' AND on_topic
