-- Status per port-hour with report counts, as the stream keeps it.
WITH {series}
SELECT port, obs_date, obs_hour, is_open, n_reports, n_open FROM status_hours
