-- For every hour ahead of a start, a lookup of the last forecast issued by then.
WITH {transactions},
{series},
ahead AS (
    SELECT transaction_id, port, startdate + starthour * INTERVAL 1 HOUR AS probe,
           startdate + (starthour + o) * INTERVAL 1 HOUR AS ts
    FROM transactions, range(0, 25) t(o) WHERE port IS NOT NULL AND startdate IS NOT NULL
),
issued AS (
    SELECT c.*, c.obs_date + c.obs_hour * INTERVAL 1 HOUR AS ts, w.issued_at
    FROM forecast_clean c JOIN weather_forecast w USING (forecast_id)
    WHERE c.obs_date IS NOT NULL AND c.obs_hour IS NOT NULL AND c.open_v2 IS NOT NULL
),
known AS (
    SELECT a.transaction_id, i.open_v1, i.open_v2, s.is_open,
           row_number() OVER (PARTITION BY a.transaction_id, a.ts ORDER BY i.issued_at DESC, i.forecast_id DESC) AS k
    FROM ahead a JOIN issued i ON i.port = a.port AND i.ts = a.ts AND i.issued_at <= a.probe
    JOIN status_hours s ON s.port = a.port AND s.obs_date + s.obs_hour * INTERVAL 1 HOUR = a.ts
)
SELECT transaction_id, count(open_v1) AS hours_compared, CAST(sum(open_v1) AS BIGINT) AS expected_open_v1,
       CAST(sum(open_v2) AS DOUBLE) AS expected_open_v2, CAST(sum(is_open) AS BIGINT) AS observed_open
FROM (SELECT DISTINCT transaction_id FROM ahead) LEFT JOIN (SELECT * FROM known WHERE k = 1) USING (transaction_id)
GROUP BY transaction_id
