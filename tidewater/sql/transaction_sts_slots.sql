-- Numbered transfer slots.
WITH {transactions}
SELECT transaction_id, sts_seq, row_id, supplier, start_STS, starthour_STS, end_STS, endhour_STS, duration_STS FROM slots
