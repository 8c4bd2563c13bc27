-- audit_dictionary: DuckDB SQL over views named after the tables; report time 2025-09-15 07:00 UTC.
WITH gdict AS (
    SELECT label, pattern, 'keyword' AS origin FROM keywords
    UNION ALL
    SELECT label, pattern, 'company' AS origin FROM companies WHERE ticker IN (SELECT ticker FROM gauge_tickers)
)
SELECT (SELECT count(*) FROM companies) AS n_companies,
       (SELECT count(*) FILTER (WHERE NOT needs_context) FROM companies) AS n_plain,
       (SELECT count(*) FILTER (WHERE needs_context) FROM companies) AS n_ambiguous,
       (SELECT coalesce(list_sort(list(ticker)), []) FROM (SELECT ticker FROM companies GROUP BY ticker HAVING count(*) > 1)) AS duplicate_tickers,
       (SELECT count(*) FROM gdict) AS n_gauge,
       (SELECT coalesce(list_sort(list(ticker)), []) FROM gauge_tickers WHERE ticker NOT IN (SELECT ticker FROM companies)) AS unknown_gauge_tickers,
       (SELECT count(*) FROM companies) = 100 AND (SELECT count(*) FROM gdict) = 28
         AND (SELECT count(*) FROM (SELECT ticker FROM companies GROUP BY ticker HAVING count(*) > 1)) = 0 AS ok
