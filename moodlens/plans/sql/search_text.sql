-- search_text: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT record_id, lower(replace(concat_ws(' ', coalesce(themes, ''), coalesce(persons, ''), coalesce(organizations, ''), coalesce(names, ''), coalesce(extras, ''), coalesce(url, '')), 'İ', 'i')) AS text FROM articles
