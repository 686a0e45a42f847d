-- Forecast per port-hour.
WITH {series}
SELECT port, obs_date, obs_hour, open_v1, open_v2 FROM forecast_hours
