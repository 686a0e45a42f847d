{rows},
clean AS (
    SELECT * FROM rows WHERE is_duplicate = 0
),
span AS (
    SELECT transaction_id,
           arg_min(vessel_name, row_id) FILTER (WHERE vessel_name IS NOT NULL) AS vessel_name,
           arg_min(vessel_code, row_id) FILTER (WHERE vessel_code IS NOT NULL) AS vessel_code,
           arg_min(vessel_type, row_id) FILTER (WHERE vessel_type IS NOT NULL) AS vessel_type,
           arg_min(in_service_commission, row_id) FILTER (WHERE in_service_commission IS NOT NULL)
               AS in_service_commission,
           arg_min(dwt, row_id) FILTER (WHERE dwt IS NOT NULL) AS dwt,
           arg_min(gt, row_id) FILTER (WHERE gt IS NOT NULL) AS gt,
           arg_min(draught, row_id) FILTER (WHERE draught IS NOT NULL) AS draught,
           CAST(min(start_dt_round) AS DATE) AS startdate,
           CAST(hour(min(start_dt_round)) AS INTEGER) AS starthour,
           CAST(max(end_dt_round) AS DATE) AS enddate,
           CAST(hour(max(end_dt_round)) AS INTEGER) AS endhour,
           CAST(round_even(date_diff('second', min(start_dt), max(end_dt)) / 3600.0, 0) AS BIGINT) AS duration,
           CAST(count(*) FILTER (WHERE is_sts = 1) AS BIGINT) AS supplier_n
    FROM clean
    GROUP BY transaction_id
),
anch AS (
    SELECT transaction_id, row_id, port_matched, port_raw FROM clean WHERE is_anchorage = 1
),
port_firsts AS (
    SELECT transaction_id, port_matched AS v, min(row_id) AS r
    FROM anch WHERE port_matched IS NOT NULL GROUP BY 1, 2
),
raw_firsts AS (
    SELECT transaction_id, port_raw AS v, min(row_id) AS r
    FROM anch WHERE port_matched IS NULL AND port_raw IS NOT NULL GROUP BY 1, 2
),
ports AS (
    SELECT transaction_id, arg_min(v, r) AS port,
           CAST(count(*) >= 2 AS INTEGER) AS port_multi_flag,
           string_agg(v, '; ' ORDER BY r) AS port_all_matched
    FROM port_firsts GROUP BY 1
),
unmatched AS (
    SELECT transaction_id, string_agg(v, '; ' ORDER BY r) AS unmatched_port FROM raw_firsts GROUP BY 1
),
slots AS (
    SELECT transaction_id, row_id, supplier_raw AS supplier,
           startdate_round AS start_STS, starthour_round AS starthour_STS,
           enddate_round AS end_STS, endhour_round AS endhour_STS,
           CAST(round_even(date_diff('second', start_dt, end_dt) / 3600.0, 0) AS BIGINT) AS duration_STS,
           CAST(row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY start_dt ASC NULLS LAST, end_dt ASC NULLS LAST, row_id) AS INTEGER)
               AS sts_seq,
           count(*) OVER (PARTITION BY transaction_id) AS n_in_tx
    FROM clean WHERE is_sts = 1
),
wide AS (
    SELECT transaction_id,
           {slot_pivot},
           CAST(sum(coalesce(duration_STS, 0)) AS BIGINT) AS duration_STS,
           max(end_STS) FILTER (WHERE sts_seq = n_in_tx) AS end_STS_final,
           max(endhour_STS) FILTER (WHERE sts_seq = n_in_tx) AS endhour_STS_final
    FROM slots GROUP BY transaction_id
),
tx_all AS (
    SELECT s.transaction_id, s.vessel_name, s.vessel_code, s.vessel_type, s.in_service_commission,
           s.dwt, s.gt, s.draught, s.startdate, s.starthour, s.enddate, s.endhour, s.duration,
           p.port, CAST(coalesce(p.port_multi_flag, 0) AS INTEGER) AS port_multi_flag,
           p.port_all_matched, u.unmatched_port,
           {slot_columns},
           s.supplier_n, w.duration_STS, w.end_STS_final, w.endhour_STS_final
    FROM span s
    LEFT JOIN ports p USING (transaction_id)
    LEFT JOIN unmatched u USING (transaction_id)
    LEFT JOIN wide w USING (transaction_id)
),
dup_ranked AS (
    SELECT *,
           startdate IS NOT NULL AND enddate IS NOT NULL AS is_candidate,
           row_number() OVER (PARTITION BY startdate IS NOT NULL AND enddate IS NOT NULL,
                                           vessel_code, startdate, starthour, enddate, endhour, port
                              ORDER BY supplier_n DESC, transaction_id) AS dup_rank_all,
           count(*) OVER (PARTITION BY startdate IS NOT NULL AND enddate IS NOT NULL,
                                       vessel_code, startdate, starthour, enddate, endhour, port) AS group_size_all,
           count(*) FILTER (WHERE supplier_n > 0) OVER (PARTITION BY startdate IS NOT NULL AND enddate IS NOT NULL,
                                       vessel_code, startdate, starthour, enddate, endhour, port) AS n_with_sts
    FROM tx_all
),
transactions AS (
    SELECT * EXCLUDE (is_candidate, dup_rank_all, group_size_all, n_with_sts)
    FROM dup_ranked WHERE NOT is_candidate OR dup_rank_all = 1
)
