-- Status per port-hour.
WITH {series}
SELECT port, obs_date, obs_hour, is_open FROM status_hours
