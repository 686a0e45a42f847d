-- Status at every window hour.
WITH {windows}
, offsets AS (SELECT CAST(o AS INTEGER) AS o FROM range(-24, 25) t(o)),
grid AS (SELECT p.transaction_id, o, p.port, p.probe + o * INTERVAL 1 HOUR AS ts FROM probes p, offsets)
SELECT g.transaction_id, g.o AS "offset", CAST(s.port IS NOT NULL AS INTEGER) AS matched, s.is_open
FROM grid g LEFT JOIN status_hours s
  ON s.port = g.port AND s.obs_date = CAST(g.ts AS DATE) AND s.obs_hour = hour(g.ts)
