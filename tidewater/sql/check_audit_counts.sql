-- Sizes of two audits.
WITH {rows}
SELECT 'cross_day' AS audit, CAST(count(*) AS BIGINT) AS n_rows FROM rows
WHERE (hour(start_dt) = 23 AND minute(start_dt) >= 30) OR (hour(end_dt) = 23 AND minute(end_dt) >= 30)
UNION ALL
SELECT 'unmatched_ports', CAST(count(DISTINCT location_details) AS BIGINT) FROM rows
WHERE is_anchorage = 1 AND port_matched IS NULL AND location_details IS NOT NULL
  AND starts_with(lower(location_details), 'at ')
