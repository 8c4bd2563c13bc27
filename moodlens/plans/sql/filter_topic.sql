-- filter_topic: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT record_id, themes FROM articles WHERE coalesce(regexp_matches(lower(replace(themes, 'İ', 'i')), (SELECT pattern FROM match_rules WHERE rule = 'topic')), false)
