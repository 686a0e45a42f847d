-- Lines whose rounding crosses midnight.
WITH {rows}
SELECT row_id, transaction_id, operation, start_raw, start_dt, start_dt_round, end_raw, end_dt, end_dt_round FROM rows WHERE (hour(start_dt) = 23 AND minute(start_dt) >= 30) OR (hour(end_dt) = 23 AND minute(end_dt) >= 30)
