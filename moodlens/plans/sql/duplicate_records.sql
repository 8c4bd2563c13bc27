-- duplicate_records: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT record_id, count(*) AS n_copies, count(DISTINCT (record_id, partition_date, url, source, themes, persons, organizations, names, extras, tone_raw)) AS n_versions,
       min(partition_date) AS first_partition, max(partition_date) AS last_partition
FROM articles GROUP BY record_id HAVING count(*) > 1
