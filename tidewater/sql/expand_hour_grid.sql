-- Hours around each start.
WITH {windows}
, offsets AS (SELECT CAST(o AS INTEGER) AS o FROM range(-24, 25) t(o))
SELECT p.transaction_id, o AS "offset", p.port, p.probe + o * INTERVAL 1 HOUR AS match_ts,
       CAST(p.probe + o * INTERVAL 1 HOUR AS DATE) AS match_date, CAST(hour(p.probe + o * INTERVAL 1 HOUR) AS INTEGER) AS match_hour,
       CAST(abs(o) <= 6 AS INTEGER) AS in_6, CAST(abs(o) <= 12 AS INTEGER) AS in_12, CAST(abs(o) <= 24 AS INTEGER) AS in_24
FROM probes p, offsets
