-- Profile of window measures.
WITH {windows}
, long AS (
    UNPIVOT (SELECT CAST(openhour_6 AS DOUBLE) AS openhour_6, CAST(openhour_12 AS DOUBLE) AS openhour_12,
                    CAST(openhour_24 AS DOUBLE) AS openhour_24, CAST(openhourf_6_v1 AS DOUBLE) AS openhourf_6_v1,
                    CAST(openhourf_12_v1 AS DOUBLE) AS openhourf_12_v1, CAST(openhourf_24_v1 AS DOUBLE) AS openhourf_24_v1,
                    openhourf_6_v2, openhourf_12_v2, openhourf_24_v2 FROM final)
    ON COLUMNS(*) INTO NAME variable VALUE v
)
SELECT variable, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS "min", max(v) AS "max"
FROM long GROUP BY variable
