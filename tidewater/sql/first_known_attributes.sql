-- First known attributes.
WITH {transactions}
SELECT transaction_id, vessel_name, vessel_code, vessel_type, in_service_commission, dwt, gt, draught FROM span
