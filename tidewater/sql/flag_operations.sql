-- Recoded operations and flags.
WITH {rows}
SELECT row_id, operation, is_anchorage, is_sts FROM rows
