-- Open probability by weather index.
WITH t AS (
    SELECT CASE WHEN regexp_full_match({strip(mio)}, '{decimal}') THEN TRY_CAST({strip(mio)} AS DOUBLE) END AS m,
           CASE WHEN regexp_full_match({strip(replace(average, '%', ''))}, '{decimal}')
                THEN TRY_CAST({strip(replace(average, '%', ''))} AS DOUBLE) END / 100.0 AS closure
    FROM closure_rates
)
SELECT CAST(m AS INTEGER) AS mio, closure, 1.0 - closure AS open_prob FROM t WHERE m = floor(m)
