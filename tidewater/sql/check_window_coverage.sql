-- Coverage classes.
WITH {windows}
, cov AS (
    SELECT 'anchor' AS source, 6 AS radius, anchor_window_coverage_6 AS c FROM final
    UNION ALL SELECT 'anchor', 12, anchor_window_coverage_12 FROM final
    UNION ALL SELECT 'anchor', 24, anchor_window_coverage_24 FROM final
    UNION ALL SELECT 'weather', 6, weather_window_coverage_6 FROM final
    UNION ALL SELECT 'weather', 12, weather_window_coverage_12 FROM final
    UNION ALL SELECT 'weather', 24, weather_window_coverage_24 FROM final
)
SELECT source, CAST(radius AS INTEGER) AS radius,
       CAST(count(*) FILTER (WHERE c = 2 * radius + 1) AS BIGINT) AS "full",
       CAST(count(*) FILTER (WHERE c > 0 AND c < 2 * radius + 1) AS BIGINT) AS partial,
       CAST(count(*) FILTER (WHERE c = 0) AS BIGINT) AS "none",
       CAST(count(*) FILTER (WHERE c IS NULL) AS BIGINT) AS missing
FROM cov GROUP BY source, radius
