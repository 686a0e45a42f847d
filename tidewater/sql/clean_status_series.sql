-- Typed status reports.
WITH {series}
SELECT report_id, port, obs_date, obs_hour, obs_date + obs_hour * INTERVAL 1 HOUR AS obs_ts, is_open, CAST(port IS NOT NULL AND obs_date IS NOT NULL AND obs_hour IS NOT NULL AS INTEGER) AS usable FROM status_clean
