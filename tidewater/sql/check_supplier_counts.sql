-- Transfer count mismatches.
WITH {transactions}
, raw AS (
    SELECT transaction_id, CAST(count(*) AS BIGINT) AS raw_sts_count FROM rows
    WHERE is_duplicate = 0 AND is_sts = 1 GROUP BY 1
)
SELECT r.transaction_id, r.raw_sts_count, t.supplier_n AS final_supplier_n
FROM raw r JOIN transactions t USING (transaction_id) WHERE r.raw_sts_count <> t.supplier_n
