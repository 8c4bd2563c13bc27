-- read_outlets: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT domain, countrycode, cnt FROM outlets
