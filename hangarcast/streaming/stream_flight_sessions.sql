WITH marked AS (
    SELECT *, read_at > lag(read_at) OVER in_order + INTERVAL 30 MINUTE AS after_silence
    FROM dated_readings
    WINDOW in_order AS (PARTITION BY aircraftid ORDER BY read_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_silence) OVER (PARTITION BY aircraftid ORDER BY read_at)
            AS session_no
    FROM marked
)
SELECT aircraftid, min(read_at) AS first_at, max(read_at) AS last_at, count(*) AS n_readings,
    avg(sensor_value) AS avg_value
FROM numbered
GROUP BY aircraftid, session_no
