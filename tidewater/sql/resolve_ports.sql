-- Port resolution per transaction.
WITH {transactions}
SELECT s.transaction_id, p.port, CAST(coalesce(p.port_multi_flag, 0) AS INTEGER) AS port_multi_flag, p.port_all_matched, u.unmatched_port FROM span s LEFT JOIN ports p USING (transaction_id) LEFT JOIN unmatched u USING (transaction_id)
