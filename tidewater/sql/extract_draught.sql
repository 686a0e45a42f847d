-- Draught in metres.
WITH {rows}
SELECT row_id, draught FROM rows
