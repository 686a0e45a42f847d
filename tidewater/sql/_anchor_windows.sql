-- Observed open hours around each probe of the base transactions, as a band join.
probes AS (
    SELECT transaction_id, port, startdate + starthour * INTERVAL 1 HOUR AS probe
    FROM base WHERE port IS NOT NULL AND startdate IS NOT NULL
),
anchor_band AS (
    SELECT p.transaction_id,
           abs(date_diff('hour', p.probe, s.obs_date + s.obs_hour * INTERVAL 1 HOUR)) AS dist, s.is_open
    FROM probes p JOIN status_hours s
      ON s.port = p.port
     AND s.obs_date + s.obs_hour * INTERVAL 1 HOUR BETWEEN p.probe - INTERVAL 24 HOUR AND p.probe + INTERVAL 24 HOUR
),
anchor_sums AS (
    SELECT transaction_id,
           count(*) FILTER (WHERE dist <= 6) AS c6, count(*) FILTER (WHERE dist <= 12) AS c12,
           count(*) AS c24,
           sum(is_open) FILTER (WHERE dist <= 6) AS o6, sum(is_open) FILTER (WHERE dist <= 12) AS o12,
           sum(is_open) AS o24
    FROM anchor_band GROUP BY 1
),
anchor AS (
    SELECT t.transaction_id,
           CAST(CASE WHEN coalesce(c6, 0) > 0 THEN o6 END AS BIGINT) AS openhour_6,
           CAST(CASE WHEN coalesce(c12, 0) > 0 THEN o12 END AS BIGINT) AS openhour_12,
           CAST(CASE WHEN coalesce(c24, 0) > 0 THEN o24 END AS BIGINT) AS openhour_24,
           CAST(coalesce(c6, 0) AS BIGINT) AS anchor_window_coverage_6,
           CAST(coalesce(c12, 0) AS BIGINT) AS anchor_window_coverage_12,
           CAST(coalesce(c24, 0) AS BIGINT) AS anchor_window_coverage_24,
           CAST(coalesce(c24, 0) > 0 AS INTEGER) AS anchor_match_flag
    FROM base t LEFT JOIN anchor_sums USING (transaction_id)
)
