-- One count per index and anchorage, each found by its own lookup.
WITH {series},
frame AS (
    SELECT CAST(i AS INTEGER) AS mio, port
    FROM range(1, 5) t(i), (SELECT DISTINCT port FROM port_prefixes UNION ALL SELECT 'Average')
),
seen AS (
    SELECT f.windex_num, f.port, s.is_open
    FROM forecast_clean f JOIN status_hours s USING (port, obs_date, obs_hour)
    WHERE f.port IN (SELECT port FROM port_prefixes)
),
counted AS (
    SELECT mio, port,
           (SELECT count(*) FROM seen s WHERE s.windex_num = mio AND f.port IN (s.port, 'Average')) AS n_forecasts,
           (SELECT count(*) FROM seen s WHERE s.windex_num = mio AND f.port IN (s.port, 'Average') AND is_open = 0)
               AS n_closed
    FROM frame f
)
SELECT *, n_closed / nullif(n_forecasts, 0) AS closure, 1 - n_closed / nullif(n_forecasts, 0) AS open_prob FROM counted
