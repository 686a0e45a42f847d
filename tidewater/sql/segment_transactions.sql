-- Transaction of every line and the vessel text filled down.
WITH {rows}
SELECT row_id, transaction_id, vessel_filled, CAST(vessel_raw IS NOT NULL AS INTEGER) AS is_first FROM stripped
