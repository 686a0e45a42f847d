-- Typed forecasts.
WITH {series}
SELECT forecast_id, port, obs_date, obs_hour, windex_num, open_v1, open_v2, CAST(port IS NOT NULL AND obs_date IS NOT NULL AND obs_hour IS NOT NULL AS INTEGER) AS usable FROM forecast_clean
