-- The typed row table of the log.
WITH {rows}
SELECT * FROM rows
