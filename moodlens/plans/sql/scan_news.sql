-- scan_news: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT * FROM articles WHERE partition_date BETWEEN DATE '2025-09-14' AND DATE '2025-09-15'
