-- The values as of every day on which any report arrived, kept where they differ from the day before.
WITH {transactions},
{series},
probes AS (
    SELECT transaction_id, port, startdate + starthour * INTERVAL 1 HOUR AS probe
    FROM transactions WHERE port IS NOT NULL AND startdate IS NOT NULL
),
known AS (
    SELECT c.port, c.obs_date + c.obs_hour * INTERVAL 1 HOUR AS ts, CAST(s.received_at AS DATE) AS day, c.is_open
    FROM status_clean c JOIN anchorage_status s USING (report_id)
    WHERE c.port IS NOT NULL AND c.obs_date IS NOT NULL AND c.obs_hour IS NOT NULL
),
firsts AS (
    SELECT port, ts, min(day) AS covered_on, min(day) FILTER (WHERE is_open = 1) AS open_on FROM known GROUP BY ALL
),
near AS (
    SELECT p.transaction_id, abs(date_diff('hour', p.probe, f.ts)) AS dist, f.covered_on, f.open_on
    FROM probes p JOIN firsts f ON f.port = p.port AND f.ts BETWEEN p.probe - INTERVAL 24 HOUR AND p.probe + INTERVAL 24 HOUR
),
days AS (
    SELECT transaction_id, covered_on AS day FROM near
    UNION
    SELECT transaction_id, open_on FROM near WHERE open_on IS NOT NULL
),
as_of AS (
    SELECT d.transaction_id, d.day AS revised_on,
           count(*) FILTER (WHERE dist <= 6) AS c6, count(*) FILTER (WHERE dist <= 12) AS c12, count(*) AS c24,
           count(*) FILTER (WHERE dist <= 6 AND open_on <= d.day) AS o6,
           count(*) FILTER (WHERE dist <= 12 AND open_on <= d.day) AS o12,
           count(*) FILTER (WHERE open_on <= d.day) AS o24
    FROM days d JOIN near n ON n.transaction_id = d.transaction_id AND n.covered_on <= d.day
    GROUP BY ALL
)
SELECT transaction_id, revised_on,
       CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY revised_on) AS INTEGER) AS revision,
       CAST(revised_on = max(revised_on) OVER (PARTITION BY transaction_id) AS INTEGER) AS is_current,
       CASE WHEN c6 > 0 THEN o6 END AS openhour_6, CASE WHEN c12 > 0 THEN o12 END AS openhour_12, o24 AS openhour_24,
       c6 AS anchor_window_coverage_6, c12 AS anchor_window_coverage_12, c24 AS anchor_window_coverage_24
FROM as_of
