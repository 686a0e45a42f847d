-- Members of duplicate groups.
WITH {transactions}
SELECT transaction_id, CASE WHEN n_with_sts >= 2 THEN 'real' ELSE 'shell' END AS dup_class, CAST(dup_rank_all = 1 AS INTEGER) AS kept, vessel_name, vessel_code, startdate, starthour, enddate, endhour, port, supplier_n, {suppliers} FROM dup_ranked WHERE is_candidate AND group_size_all >= 2
