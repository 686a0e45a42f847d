-- Span of each transaction.
WITH {transactions}
SELECT transaction_id, startdate, starthour, enddate, endhour, duration FROM span
