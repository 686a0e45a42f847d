-- Forecast per port-hour with row counts, as the stream keeps it.
WITH {series}
SELECT port, obs_date, obs_hour, open_v1, open_v2, n_rows FROM forecast_hours
