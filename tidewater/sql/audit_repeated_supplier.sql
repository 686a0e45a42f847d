-- One supplier in several slots.
WITH {transactions}
, supplier_list AS (
    SELECT transaction_id, unnest([{suppliers}]) AS s FROM transactions
),
repeated AS (
    SELECT DISTINCT transaction_id FROM supplier_list WHERE s IS NOT NULL
    GROUP BY transaction_id, s HAVING count(*) >= 2
)
SELECT transaction_id, supplier_n, {suppliers} FROM transactions WHERE transaction_id IN (SELECT transaction_id FROM repeated)
