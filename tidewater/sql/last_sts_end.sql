-- End of the last slot.
WITH {transactions}
SELECT s.transaction_id, w.end_STS_final, w.endhour_STS_final FROM span s LEFT JOIN wide w USING (transaction_id)
