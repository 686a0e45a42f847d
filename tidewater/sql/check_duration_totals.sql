-- Total hours mismatches.
WITH {transactions}
, d AS (
    SELECT transaction_id, duration_STS,
           CAST({slot_duration_sum} AS BIGINT) AS slot_sum
    FROM transactions
)
SELECT * FROM d WHERE duration_STS IS NOT NULL AND abs(duration_STS - slot_sum) > 0.01
