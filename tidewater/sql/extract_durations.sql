-- Durations in hours.
WITH {rows}
SELECT row_id, duration_hours FROM rows
