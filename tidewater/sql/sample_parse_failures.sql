-- First unreadable start texts.
WITH {rows}
SELECT start_raw, min(row_id) AS first_row_id FROM rows WHERE start_dt IS NULL GROUP BY start_raw ORDER BY first_row_id LIMIT 10
