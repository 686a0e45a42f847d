-- Repeated lines.
WITH {rows}
SELECT row_id, transaction_id, vessel_raw AS vessel_name, operation, start_raw, end_raw, location_details FROM rows WHERE is_duplicate = 1
