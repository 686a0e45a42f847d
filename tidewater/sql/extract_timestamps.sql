-- Times parsed and rounded.
WITH {rows}
SELECT row_id, start_dt, end_dt, start_dt_round, end_dt_round, startdate_round, starthour_round, enddate_round, endhour_round FROM rows
