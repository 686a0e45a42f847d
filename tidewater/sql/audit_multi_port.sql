-- Multi-port transactions.
WITH {transactions}
SELECT transaction_id, port, port_all_matched, unmatched_port FROM transactions WHERE port_multi_flag = 1
