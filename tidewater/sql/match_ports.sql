-- Anchorage of every line.
WITH {rows}
SELECT row_id, port_matched, port_raw FROM rows
