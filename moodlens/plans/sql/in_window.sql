-- in_window: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT * FROM articles WHERE substr(record_id, 1, 14) BETWEEN '20250914070000' AND '20250915070000'
