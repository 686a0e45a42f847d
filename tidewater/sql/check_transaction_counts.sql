-- Volume reconciliation.
WITH {transactions}
SELECT CAST((SELECT count(DISTINCT transaction_id) FROM rows) AS BIGINT) AS raw_transactions,
       CAST((SELECT count(*) FROM transactions) AS BIGINT) AS final_transactions,
       CAST((SELECT count(DISTINCT transaction_id) FROM rows) - (SELECT count(*) FROM transactions) AS BIGINT) AS lost_transactions,
       CAST((SELECT count(*) FROM rows WHERE is_duplicate = 1) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM rows WHERE is_duplicate = 0) AS BIGINT) AS clean_rows
