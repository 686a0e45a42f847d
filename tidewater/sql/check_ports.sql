-- Port coverage verdict.
WITH {transactions}
, c AS (
    SELECT CAST(count(*) FILTER (WHERE port IS NOT NULL) AS BIGINT) AS with_port,
           CAST(count(*) FILTER (WHERE port IS NULL) AS BIGINT) AS without_port,
           CAST(count(*) FILTER (WHERE port_multi_flag = 1) AS BIGINT) AS multi_port,
           count(*) FILTER (WHERE port IS NOT NULL) / nullif(count(*), 0) AS match_rate,
           CAST((SELECT count(DISTINCT port) FROM transactions WHERE port IS NOT NULL
                 AND port NOT IN (SELECT port FROM port_prefixes)) AS BIGINT) AS n_unexpected
    FROM transactions
)
SELECT *, CASE WHEN n_unexpected = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
