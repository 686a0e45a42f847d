-- Transfer records per transaction.
WITH {transactions}
SELECT transaction_id, supplier_n FROM span
