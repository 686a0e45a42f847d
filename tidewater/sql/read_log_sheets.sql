-- Data lines with their position.
WITH {rows}
SELECT row_id, sheet, line_no, vessel_raw, col_1, operation_in AS operation, location, country, start_raw, end_raw, duration_raw, draught_raw, location_details FROM lines
