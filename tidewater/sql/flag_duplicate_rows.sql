-- Repeated lines flagged.
WITH {rows}
SELECT row_id, is_duplicate FROM rows
