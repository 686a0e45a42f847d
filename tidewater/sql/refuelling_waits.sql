-- Waits compared with every hour and every other wait of their port.
WITH {windows}
, arrivals AS (
    SELECT t.transaction_id, t.port, min(c.start_dt) AS arrived
    FROM transactions t JOIN clean c ON c.transaction_id = t.transaction_id AND c.port_matched = t.port
    WHERE c.is_anchorage = 1 GROUP BY ALL
),
waits AS (
    SELECT a.*, (SELECT min(c.start_dt) FROM clean c WHERE c.transaction_id = a.transaction_id AND c.is_sts = 1)
                AS first_transfer
    FROM arrivals a
),
hours AS (
    SELECT port, obs_date + obs_hour * INTERVAL 1 HOUR AS ts, is_open FROM status_hours
)
SELECT w.transaction_id, w.port, w.arrived, w.first_transfer,
       date_diff('second', w.arrived, w.first_transfer) / 3600.0 AS wait_hours,
       (SELECT count(*) FROM hours h WHERE h.port = w.port AND h.ts >= w.arrived AND h.ts < w.first_transfer)
           AS hours_reported,
       (SELECT count(*) FROM hours h WHERE h.port = w.port AND h.ts >= w.arrived AND h.ts < w.first_transfer
                                       AND h.is_open = 0) AS hours_closed,
       (SELECT count(*) FROM waits o WHERE o.port = w.port AND o.first_transfer >= o.arrived
                                       AND o.arrived < w.arrived AND o.first_transfer > w.arrived) AS n_waiting
FROM waits w
WHERE w.first_transfer >= w.arrived
