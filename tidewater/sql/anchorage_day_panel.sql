-- Each source summed by itself, then joined on the days that any of them has.
WITH {transactions}, {series},
t AS (
    SELECT port, startdate AS day, count(*) AS n_transactions, CAST(sum(supplier_n) AS BIGINT) AS n_transfers,
           CAST(sum(coalesce(duration_STS, 0)) AS BIGINT) AS transfer_hours
    FROM transactions WHERE startdate IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT port, obs_date AS day, count(*) AS hours_reported, CAST(sum(is_open) AS BIGINT) AS hours_open
    FROM status_hours GROUP BY ALL
),
f AS (
    SELECT port, obs_date AS day, count(*) AS hours_forecast, CAST(sum(open_v1) AS BIGINT) AS forecast_open_v1,
           sum(coalesce(open_v2, 0)) AS forecast_open_v2
    FROM forecast_hours GROUP BY ALL
)
SELECT port, day, coalesce(n_transactions, 0) AS n_transactions, coalesce(n_transfers, 0) AS n_transfers,
       coalesce(transfer_hours, 0) AS transfer_hours, coalesce(hours_reported, 0) AS hours_reported, hours_open,
       coalesce(hours_forecast, 0) AS hours_forecast, forecast_open_v1, forecast_open_v2
FROM t FULL JOIN s USING (port, day) FULL JOIN f USING (port, day)
WHERE port IN (SELECT port FROM port_prefixes)
