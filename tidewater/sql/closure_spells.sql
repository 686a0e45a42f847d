-- Spells compared with every line of their port.
WITH {windows}
, shut AS (
    SELECT port, obs_date + obs_hour * INTERVAL 1 HOUR AS ts FROM status_hours WHERE is_open = 0
),
spells AS (
    SELECT port, min(ts) AS closed_from, max(ts) + INTERVAL 1 HOUR AS closed_until, count(*) AS n_hours
    FROM (SELECT *, ts - row_number() OVER (PARTITION BY port ORDER BY ts) * INTERVAL 1 HOUR AS run FROM shut)
    GROUP BY port, run
),
kept_lines AS (
    SELECT c.*, t.port FROM clean c JOIN transactions t USING (transaction_id)
)
SELECT s.*,
       (SELECT count(DISTINCT l.transaction_id) FROM kept_lines l
        WHERE l.is_anchorage = 1 AND l.port_matched = s.port
          AND l.start_dt < s.closed_until AND l.end_dt > s.closed_from) AS n_held,
       (SELECT count(*) FROM kept_lines l
        WHERE l.is_sts = 1 AND l.port = s.port
          AND l.start_dt >= s.closed_from AND l.start_dt < s.closed_until) AS n_transfers
FROM spells s
