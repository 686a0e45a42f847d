-- Forecast openness around each probe of the base transactions, as a band join.
weather_band AS (
    SELECT p.transaction_id,
           abs(date_diff('hour', p.probe, f.obs_date + f.obs_hour * INTERVAL 1 HOUR)) AS dist,
           f.open_v1, f.open_v2
    FROM probes p JOIN forecast_hours f
      ON f.port = p.port
     AND f.obs_date + f.obs_hour * INTERVAL 1 HOUR BETWEEN p.probe - INTERVAL 24 HOUR AND p.probe + INTERVAL 24 HOUR
),
weather_sums AS (
    SELECT transaction_id,
           count(*) FILTER (WHERE dist <= 6) AS c6, count(*) FILTER (WHERE dist <= 12) AS c12,
           count(*) AS c24,
           sum(open_v1) FILTER (WHERE dist <= 6) AS a6, sum(open_v1) FILTER (WHERE dist <= 12) AS a12,
           sum(open_v1) AS a24,
           sum(coalesce(open_v2, 0)) FILTER (WHERE dist <= 6) AS b6,
           sum(coalesce(open_v2, 0)) FILTER (WHERE dist <= 12) AS b12,
           sum(coalesce(open_v2, 0)) AS b24
    FROM weather_band GROUP BY 1
),
weather AS (
    SELECT t.transaction_id,
           CAST(CASE WHEN coalesce(c6, 0) > 0 THEN a6 END AS BIGINT) AS openhourf_6_v1,
           CAST(CASE WHEN coalesce(c12, 0) > 0 THEN a12 END AS BIGINT) AS openhourf_12_v1,
           CAST(CASE WHEN coalesce(c24, 0) > 0 THEN a24 END AS BIGINT) AS openhourf_24_v1,
           CAST(CASE WHEN coalesce(c6, 0) > 0 THEN b6 END AS DOUBLE) AS openhourf_6_v2,
           CAST(CASE WHEN coalesce(c12, 0) > 0 THEN b12 END AS DOUBLE) AS openhourf_12_v2,
           CAST(CASE WHEN coalesce(c24, 0) > 0 THEN b24 END AS DOUBLE) AS openhourf_24_v2,
           CAST(coalesce(c6, 0) AS BIGINT) AS weather_window_coverage_6,
           CAST(coalesce(c12, 0) AS BIGINT) AS weather_window_coverage_12,
           CAST(coalesce(c24, 0) AS BIGINT) AS weather_window_coverage_24,
           CAST(coalesce(c24, 0) > 0 AS INTEGER) AS weather_match_flag
    FROM base t LEFT JOIN weather_sums USING (transaction_id)
)
