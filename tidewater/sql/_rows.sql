-- Row table of the log, stated directly: one global window for positions and
-- transactions, a correlated lookup for anchorages, a window for repeats.
lines AS (
    SELECT sheet, line_no, vessel_raw, col_1, operation AS operation_in, location, country,
           start_raw, end_raw, duration_raw, draught_raw, location_details,
           row_number() OVER (ORDER BY sheet, line_no) - 1 AS row_id
    FROM bunker_log
    WHERE line_no > 2
),
seg AS (
    SELECT *,
           count(vessel_raw) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS transaction_id
    FROM lines
),
stripped AS (
    SELECT *,
           first_value(vessel_raw) OVER (PARTITION BY transaction_id ORDER BY row_id) AS vessel_filled,
           CASE WHEN operation_in = 'TS - Bunkering' THEN 'STS - Bunkering' ELSE operation_in END
               AS operation,
           {strip(start_raw)} AS s_start,
           {strip(end_raw)} AS s_end,
           {strip(duration_raw)} AS s_dur,
           {strip(draught_raw)} AS s_draught,
           {strip(location_details)} AS s_details
    FROM seg
),
vessel AS (
    SELECT *, {strip(vessel_filled)} AS s_vessel FROM stripped
),
-- A vessel cell is cut at its code and dash, then at its status.
opened AS (
    SELECT *, regexp_extract(substr(s_vessel, 2), '{code_and_dash}') AS v_open FROM vessel
),
named AS (
    SELECT *, substr(s_vessel, strpos(substr(s_vessel, 2), v_open) + 1 + length(v_open)) AS v_rest FROM opened
),
closed AS (
    SELECT *, CASE WHEN v_open <> '' THEN regexp_extract(substr(v_rest, 2), '{status}') END AS v_close FROM named
),
cut AS (
    SELECT *, substr(v_rest, strpos(substr(v_rest, 2), v_close) + 1 + length(v_close)) AS v_tail,
           substr(s_vessel, 1, strpos(substr(s_vessel, 2), v_open)) AS v_name,
           substr(v_rest, 1, strpos(substr(v_rest, 2), v_close)) AS v_type,
           coalesce(v_close <> '', false) AS v_ok
    FROM closed
),
-- Tonnages: what stands between a comma and the unit.
dwt_read AS (
    SELECT *, CASE WHEN contains(v_tail, 'dwt') AND starts_with(v_tail, ',')
                   THEN {strip(substr(split_part(v_tail, 'dwt', 1), 2))} END AS dwt_text FROM cut
),
gt_left AS (
    SELECT *, {figure(dwt_text)} AS dwt_value,
           CASE WHEN {figure(dwt_text)} IS NULL THEN v_tail ELSE substr(v_tail, strpos(v_tail, 'dwt') + 3) END AS v_left
    FROM dwt_read
),
gt_read AS (
    SELECT *, CASE WHEN contains(v_left, 'gt') AND starts_with(v_left, ',')
                   THEN {strip(substr(split_part(v_left, 'gt', 1), 2))} END AS gt_text FROM gt_left
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(s_start, '{iso}') THEN try_strptime(s_start, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(s_start, '{dmy}') THEN try_strptime(s_start, '%d %b %Y %H:%M')
           END AS start_dt,
           CASE WHEN regexp_full_match(s_end, '{iso}') THEN try_strptime(s_end, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(s_end, '{dmy}') THEN try_strptime(s_end, '%d %b %Y %H:%M')
           END AS end_dt,
           CASE WHEN starts_with(lower(s_details), 'at ') THEN s_details END AS port_raw,
           {strip(replace(replace(s_draught, ' m', ''), 'm', ''))} AS s_draught2
    FROM gt_read
),
typed AS (
    SELECT *,
           CASE WHEN v_ok THEN {strip(v_name)}
                ELSE s_vessel END AS vessel_name,
           CASE WHEN v_ok THEN regexp_extract(v_open, '[0-9]+') END AS vessel_code,
           CASE WHEN v_ok THEN {strip(v_type)} END AS vessel_type,
           CASE WHEN v_ok THEN regexp_extract(v_close, '{status}', 1) END AS in_service_commission,
           CASE WHEN v_ok THEN dwt_value END AS dwt,
           CASE WHEN v_ok THEN {figure(gt_text)} END AS gt,
           CASE WHEN regexp_full_match(s_draught2, '{decimal}') THEN TRY_CAST(s_draught2 AS DOUBLE) END AS draught,
           CAST(coalesce(operation = 'Anchorage', false) AS INTEGER) AS is_anchorage,
           CAST(coalesce(operation = 'STS - Bunkering', false) AS INTEGER) AS is_sts,
           CASE WHEN s_dur IS NULL THEN NULL
                WHEN s_dur = '-' THEN 0.0
                WHEN regexp_matches(s_dur, '\d{ws}*day') OR regexp_matches(s_dur, '\d{ws}*h')
                     OR regexp_matches(s_dur, '\d{ws}*min')
                THEN 24 * coalesce(TRY_CAST(nullif(regexp_extract(s_dur, '(\d+){ws}*day', 1), '') AS DOUBLE), 0)
                     + coalesce(TRY_CAST(nullif(regexp_extract(s_dur, '(\d+){ws}*h', 1), '') AS DOUBLE), 0)
                     + coalesce(TRY_CAST(nullif(regexp_extract(s_dur, '(\d+){ws}*min', 1), '') AS DOUBLE), 0) / 60.0
                WHEN regexp_full_match(s_dur, '{decimal}') THEN TRY_CAST(s_dur AS DOUBLE)
           END AS duration_hours,
           CASE WHEN operation = 'STS - Bunkering' AND starts_with(lower(s_details), 'with ')
                THEN {strip(substr(s_details, 6))} END AS supplier_raw,
           CASE WHEN minute(start_dt) >= 30 THEN date_trunc('hour', start_dt) + INTERVAL 1 HOUR
                ELSE date_trunc('hour', start_dt) END AS start_dt_round,
           CASE WHEN minute(end_dt) >= 30 THEN date_trunc('hour', end_dt) + INTERVAL 1 HOUR
                ELSE date_trunc('hour', end_dt) END AS end_dt_round,
           substr(lower(replace(replace(port_raw, ' ', ''), chr(160), '')), 3) AS port_key
    FROM parsed
),
port_hit AS (
    SELECT t.row_id, arg_min(p.port, p.priority) AS port_matched
    FROM typed t JOIN port_prefixes p ON starts_with(t.port_key, p.prefix)
    WHERE t.port_raw IS NOT NULL
    GROUP BY t.row_id
),
rows AS (
    SELECT t.row_id, t.transaction_id,
           CAST(row_number() OVER (PARTITION BY t.vessel_filled, t.operation, t.start_raw, t.end_raw,
                                   t.location_details ORDER BY t.row_id) > 1 AS INTEGER) AS is_duplicate,
           t.vessel_filled AS vessel_raw, t.vessel_name, t.vessel_code, t.vessel_type,
           t.in_service_commission, t.dwt, t.gt, t.draught,
           t.operation, t.is_anchorage, t.is_sts,
           t.start_raw, t.end_raw, t.duration_raw, t.duration_hours,
           t.start_dt, t.end_dt, t.start_dt_round, t.end_dt_round,
           CAST(t.start_dt_round AS DATE) AS startdate_round, CAST(hour(t.start_dt_round) AS INTEGER) AS starthour_round,
           CAST(t.end_dt_round AS DATE) AS enddate_round, CAST(hour(t.end_dt_round) AS INTEGER) AS endhour_round,
           t.location_details, t.supplier_raw, h.port_matched, t.port_raw
    FROM typed t LEFT JOIN port_hit h USING (row_id)
)
