-- primary_country: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
SELECT domain, (arg_min(countrycode, (-cnt, countrycode)) FILTER (WHERE countrycode IS NOT NULL)) AS countrycode, max(cnt) AS cnt
FROM outlets WHERE domain IS NOT NULL GROUP BY domain
