-- assign_scope: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT record_id, source, CASE WHEN ends_with(source, '.tr') THEN 'TR' WHEN source IS NOT NULL THEN 'G20' END AS scope FROM articles WHERE source IS NOT NULL
