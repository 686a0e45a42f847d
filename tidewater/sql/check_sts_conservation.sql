-- Transfer lines conserved.
WITH {transactions}
, c AS (
    SELECT CAST((SELECT count(*) FROM rows WHERE is_duplicate = 0 AND is_sts = 1) AS BIGINT) AS clean_sts_rows,
           CAST((SELECT coalesce(sum(supplier_n), 0) FROM transactions) AS BIGINT) AS final_slots
)
SELECT clean_sts_rows, final_slots, CASE WHEN clean_sts_rows = final_slots THEN 'PASS' ELSE 'FAIL' END AS status FROM c
