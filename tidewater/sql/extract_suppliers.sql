-- Suppliers of transfer lines.
WITH {rows}
SELECT row_id, supplier_raw FROM rows
