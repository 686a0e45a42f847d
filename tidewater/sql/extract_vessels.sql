-- Vessel cells parsed.
WITH {rows}
SELECT row_id, vessel_name, vessel_code, vessel_type, in_service_commission, dwt, gt FROM typed WHERE vessel_raw IS NOT NULL
