-- Exact stage volumes.
WITH {transactions}
SELECT CAST((SELECT count(*) FROM rows) AS BIGINT) AS n_rows,
       CAST((SELECT count(DISTINCT transaction_id) FROM rows) AS BIGINT) AS n_transactions,
       CAST((SELECT count(*) FROM rows WHERE is_duplicate = 1) AS BIGINT) AS n_duplicate_rows,
       CAST((SELECT coalesce(sum(is_anchorage), 0) FROM rows WHERE is_duplicate = 0) AS BIGINT) AS n_anchorage,
       CAST((SELECT coalesce(sum(is_sts), 0) FROM rows WHERE is_duplicate = 0) AS BIGINT) AS n_sts,
       CAST((SELECT count(*) FROM transactions) AS BIGINT) AS n_final,
       CAST((SELECT count(DISTINCT s) FROM (SELECT unnest([{suppliers}]) AS s FROM transactions)) AS BIGINT) AS n_suppliers,
       CAST((SELECT count(DISTINCT port) FROM transactions) AS BIGINT) AS n_ports,
       CAST((SELECT count(*) FROM transactions WHERE port_multi_flag = 1) AS BIGINT) AS n_multi_port
