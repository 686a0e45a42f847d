-- Observed matching profile.
WITH {windows}
SELECT avg(anchor_match_flag) AS match_rate,
       avg(anchor_match_flag) FILTER (WHERE port IS NOT NULL) AS match_rate_with_port,
       CAST(min(openhour_6) AS DOUBLE) AS min_6, CAST(max(openhour_6) AS DOUBLE) AS max_6, avg(openhour_6) AS mean_6,
       CAST(min(openhour_12) AS DOUBLE) AS min_12, CAST(max(openhour_12) AS DOUBLE) AS max_12, avg(openhour_12) AS mean_12,
       CAST(min(openhour_24) AS DOUBLE) AS min_24, CAST(max(openhour_24) AS DOUBLE) AS max_24, avg(openhour_24) AS mean_24
FROM final
