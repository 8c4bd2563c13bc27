-- late_deliveries: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH r AS (SELECT partition_date, CASE WHEN regexp_full_match(substr(record_id, 1, 8), '[0-9]{8}') THEN try_strptime(substr(record_id, 1, 8), '%Y%m%d')::DATE END AS rd FROM articles)
SELECT partition_date, count(*) AS n_rows, count(*) FILTER (WHERE rd < partition_date) AS n_late,
       count(*) FILTER (WHERE rd > partition_date) AS n_early,
       coalesce(max(date_diff('day', rd, partition_date)) FILTER (WHERE rd < partition_date), 0)::INTEGER AS max_lag_days
FROM r GROUP BY partition_date
