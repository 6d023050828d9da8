WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM matrix_rows),
nearest AS (
    SELECT subsystem, row_no, min(starttime::DATE - timeid) AS days_ahead
    FROM numbered
    JOIN operation_interruptions ON aircraftregistration = aircraftid AND starttime >= timeid
    GROUP BY ALL
),
settings AS (
    SELECT DISTINCT subsystem, unnest([1, 3, 7, 14, 30]) AS horizon_days,
        (SELECT count(*) FROM numbered) AS n_rows
    FROM operation_interruptions
    WHERE subsystem IS NOT NULL
)
SELECT subsystem, horizon_days, n_rows, count(*) FILTER (days_ahead < horizon_days) AS n_positive,
    n_positive / nullif(n_rows, 0) AS positive_share
FROM settings LEFT JOIN nearest USING (subsystem)
GROUP BY subsystem, horizon_days, n_rows
