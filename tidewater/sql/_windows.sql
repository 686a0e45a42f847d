{transactions},
{series},
base AS (
    SELECT * FROM transactions
),
{anchor_windows},
{weather_windows},
final AS (
    SELECT t.*, a.* EXCLUDE (transaction_id), w.* EXCLUDE (transaction_id)
    FROM transactions t JOIN anchor a USING (transaction_id) JOIN weather w USING (transaction_id)
)
