-- Most slots of any transaction.
WITH {transactions}
SELECT CAST(coalesce(max(supplier_n), 0) AS BIGINT) AS n_slots FROM span
