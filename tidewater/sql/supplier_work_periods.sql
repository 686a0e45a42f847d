-- Periods by comparing each transfer with the latest end before it; parallel transfers by counting.
WITH {transactions},
work AS (
    SELECT supplier_raw AS supplier, transaction_id, row_id, start_dt, end_dt
    FROM clean
    WHERE is_sts = 1 AND supplier_raw IS NOT NULL AND start_dt < end_dt
      AND transaction_id IN (SELECT transaction_id FROM transactions)
),
started AS (
    SELECT *, coalesce(start_dt > max(end_dt) OVER (PARTITION BY supplier ORDER BY start_dt, row_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM work
),
in_periods AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY supplier ORDER BY start_dt, row_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM started
),
parallel AS (
    SELECT a.row_id, count(*) AS n
    FROM work a JOIN work b ON a.supplier = b.supplier AND b.start_dt <= a.start_dt AND b.end_dt > a.start_dt
    GROUP BY a.row_id
)
SELECT supplier, min(start_dt) AS period_start, max(end_dt) AS period_end, count(*) AS n_transfers,
       count(DISTINCT transaction_id) AS n_transactions, max(n) AS max_parallel
FROM in_periods JOIN parallel USING (row_id)
GROUP BY supplier, period
