-- Forecast matching profile.
WITH {windows}
SELECT avg(weather_match_flag) AS match_rate,
       avg(weather_match_flag) FILTER (WHERE port IS NOT NULL) AS match_rate_with_port,
       CAST(min(openhourf_6_v1) AS DOUBLE) AS min_6_v1, CAST(max(openhourf_6_v1) AS DOUBLE) AS max_6_v1,
       avg(openhourf_6_v1) AS mean_6_v1, avg(openhourf_6_v2) AS mean_6_v2,
       CAST(min(openhourf_12_v1) AS DOUBLE) AS min_12_v1, CAST(max(openhourf_12_v1) AS DOUBLE) AS max_12_v1,
       avg(openhourf_12_v1) AS mean_12_v1, avg(openhourf_12_v2) AS mean_12_v2,
       CAST(min(openhourf_24_v1) AS DOUBLE) AS min_24_v1, CAST(max(openhourf_24_v1) AS DOUBLE) AS max_24_v1,
       avg(openhourf_24_v1) AS mean_24_v1, avg(openhourf_24_v2) AS mean_24_v2
FROM final
