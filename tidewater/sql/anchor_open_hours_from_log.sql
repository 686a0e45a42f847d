-- Open hours around each transaction's start, duplicate transactions kept.
WITH {transactions},
{series},
base AS (
    SELECT s.transaction_id, p.port, s.startdate, s.starthour
    FROM span s LEFT JOIN ports p USING (transaction_id)
),
{anchor_windows}
SELECT b.transaction_id, b.port, b.startdate, b.starthour, a.* EXCLUDE (transaction_id)
FROM base b JOIN anchor a USING (transaction_id)
