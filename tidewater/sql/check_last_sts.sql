-- Last slot mismatches.
WITH {transactions}
, e AS (
    SELECT t.transaction_id, t.supplier_n,
           s.end_STS AS expected_end_STS_final, t.end_STS_final AS actual_end_STS_final,
           s.endhour_STS AS expected_endhour_STS_final, t.endhour_STS_final AS actual_endhour_STS_final
    FROM transactions t
    LEFT JOIN slots s ON s.transaction_id = t.transaction_id AND s.sts_seq = t.supplier_n
    WHERE t.supplier_n > 0
)
SELECT * FROM e
WHERE expected_end_STS_final IS DISTINCT FROM actual_end_STS_final
   OR expected_endhour_STS_final IS DISTINCT FROM actual_endhour_STS_final
