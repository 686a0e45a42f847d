-- Unreadable times.
WITH {rows}
SELECT CAST(count(*) FILTER (WHERE start_dt IS NULL) AS BIGINT) AS n_start_fail, CAST(count(*) FILTER (WHERE end_dt IS NULL) AS BIGINT) AS n_end_fail FROM rows
