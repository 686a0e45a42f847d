-- Deduplicated wide transactions.
WITH {transactions}
SELECT * FROM transactions
