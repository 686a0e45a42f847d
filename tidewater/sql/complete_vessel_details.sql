-- Each missing code and detail looked up among all other transactions.
WITH {transactions},
own AS (
    SELECT t.transaction_id, t.vessel_code, t.vessel_type, t.dwt, t.gt,
           (SELECT max(vessel_raw) FROM clean c WHERE c.transaction_id = t.transaction_id) AS cell
    FROM transactions t
),
known AS (
    SELECT DISTINCT vessel_code AS code FROM own WHERE vessel_code IS NOT NULL
),
from_text AS (
    SELECT o.transaction_id, min(k.code) AS code
    FROM own o JOIN known k ON list_contains(regexp_split_to_array(o.cell, '[^0-9]'), k.code)
    WHERE o.vessel_code IS NULL GROUP BY 1 HAVING count(*) = 1
),
coded AS (
    SELECT o.* EXCLUDE (vessel_code, cell), coalesce(o.vessel_code, n.code) AS vessel_code,
           CASE WHEN o.vessel_code IS NOT NULL THEN 'own' WHEN n.code IS NOT NULL THEN 'text' ELSE 'none' END
               AS code_source
    FROM own o LEFT JOIN from_text n USING (transaction_id)
),
pairs AS (
    SELECT a.transaction_id, b.vessel_type, b.dwt, b.gt,
           CASE WHEN b.transaction_id < a.transaction_id THEN a.transaction_id - b.transaction_id
                ELSE 1000000000000 + b.transaction_id END AS distance
    FROM coded a JOIN coded b ON a.vessel_code = b.vessel_code AND a.transaction_id <> b.transaction_id
),
nearest AS (
    SELECT transaction_id,
           arg_min(vessel_type, distance) FILTER (WHERE vessel_type IS NOT NULL) AS vessel_type,
           arg_min(dwt, distance) FILTER (WHERE dwt IS NOT NULL) AS dwt,
           arg_min(gt, distance) FILTER (WHERE gt IS NOT NULL) AS gt
    FROM pairs GROUP BY 1
)
SELECT c.transaction_id, c.vessel_code, c.code_source, coalesce(c.vessel_type, n.vessel_type) AS vessel_type,
       coalesce(c.dwt, n.dwt) AS dwt, coalesce(c.gt, n.gt) AS gt,
       CAST((c.vessel_type IS NULL AND n.vessel_type IS NOT NULL) AS INTEGER)
       + CAST((c.dwt IS NULL AND n.dwt IS NOT NULL) AS INTEGER)
       + CAST((c.gt IS NULL AND n.gt IS NOT NULL) AS INTEGER) AS n_completed
FROM coded c LEFT JOIN nearest n USING (transaction_id)
