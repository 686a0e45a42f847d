-- Transactions with several transfers.
WITH {transactions}
SELECT transaction_id, supplier_n, {suppliers} FROM transactions WHERE supplier_n > 1
