status_typed AS (
    SELECT report_id,
           CASE WHEN {strip(port)} IN ('', '.') THEN NULL ELSE {strip(port)} END AS port,
           DATE '1960-01-01' + date_numeric AS obs_date,
           CASE WHEN regexp_full_match({strip(hour)}, '{decimal}') THEN TRY_CAST({strip(hour)} AS DOUBLE) END AS h,
           CAST(coalesce(upper({strip(status)}) = 'OPEN', false) AS INTEGER) AS is_open
    FROM anchorage_status
),
status_clean AS (
    SELECT report_id, port, obs_date,
           CASE WHEN h = floor(h) AND h BETWEEN 0 AND 23 THEN CAST(h AS INTEGER) END AS obs_hour,
           is_open
    FROM status_typed
),
status_hours AS (
    SELECT port, obs_date, obs_hour, CAST(max(is_open) AS INTEGER) AS is_open,
           CAST(count(*) AS BIGINT) AS n_reports, CAST(sum(is_open) AS BIGINT) AS n_open
    FROM status_clean
    WHERE port IS NOT NULL AND obs_date IS NOT NULL AND obs_hour IS NOT NULL
    GROUP BY 1, 2, 3
),
forecast_typed AS (
    SELECT forecast_id,
           CASE WHEN {strip(port)} IN ('', '.') THEN NULL ELSE {strip(port)} END AS port,
           DATE '1960-01-01' + date_numeric AS obs_date,
           CASE WHEN regexp_full_match({strip(hour)}, '{decimal}') THEN TRY_CAST({strip(hour)} AS DOUBLE) END AS h,
           CASE WHEN regexp_full_match({strip(windex)}, '{decimal}') THEN TRY_CAST({strip(windex)} AS DOUBLE) END
               AS windex_num
    FROM weather_forecast
),
forecast_clean AS (
    SELECT forecast_id, port, obs_date,
           CASE WHEN h = floor(h) AND h BETWEEN 0 AND 23 THEN CAST(h AS INTEGER) END AS obs_hour,
           windex_num,
           CAST(coalesce(windex_num IN (2, 3, 4), false) AS INTEGER) AS open_v1,
           CASE windex_num WHEN 1 THEN 0.28 WHEN 2 THEN 0.73 WHEN 3 THEN 0.87 WHEN 4 THEN 0.88 END AS open_v2
    FROM forecast_typed
),
forecast_hours AS (
    SELECT port, obs_date, obs_hour, CAST(max(open_v1) AS INTEGER) AS open_v1,
           CAST(avg(open_v2) AS DOUBLE) AS open_v2, CAST(count(*) AS BIGINT) AS n_rows
    FROM forecast_clean
    WHERE port IS NOT NULL AND obs_date IS NOT NULL AND obs_hour IS NOT NULL
    GROUP BY 1, 2, 3
)
