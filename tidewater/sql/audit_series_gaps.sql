-- Missing hours per source from the grid of needed hours, grouped into runs.
WITH {windows}
, needed AS (
    SELECT p.transaction_id, p.port, p.probe + o * INTERVAL 1 HOUR AS ts
    FROM probes p, range(-24, 25) t(o)
),
known AS (
    SELECT 'anchorage' AS source, port, obs_date + obs_hour * INTERVAL 1 HOUR AS ts FROM status_hours
    UNION ALL
    SELECT 'weather', port, obs_date + obs_hour * INTERVAL 1 HOUR FROM forecast_hours
),
missing AS (
    SELECT s.source, n.* FROM needed n, (VALUES ('anchorage'), ('weather')) s(source)
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.source = s.source AND k.port = n.port AND k.ts = n.ts)
),
runs AS (
    SELECT source, port, ts, ts - dense_rank() OVER (PARTITION BY source, port ORDER BY ts) * INTERVAL 1 HOUR AS run
    FROM (SELECT DISTINCT source, port, ts FROM missing)
),
lacking AS (
    SELECT source, transaction_id FROM missing GROUP BY ALL HAVING count(*) = 49
)
SELECT r.source, r.port, min(r.ts) AS gap_start, max(r.ts) AS gap_end, count(DISTINCT r.ts) AS n_hours,
       count(DISTINCT m.transaction_id) AS n_transactions, count(DISTINCT l.transaction_id) AS n_unmatched
FROM runs r JOIN missing m USING (source, port, ts)
LEFT JOIN lacking l ON l.source = m.source AND l.transaction_id = m.transaction_id
GROUP BY r.source, r.port, r.run
