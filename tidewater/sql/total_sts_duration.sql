-- Total slot hours.
WITH {transactions}
SELECT s.transaction_id, w.duration_STS FROM span s LEFT JOIN wide w USING (transaction_id)
