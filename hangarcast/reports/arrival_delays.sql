WITH delays AS (
    SELECT 'sensor_readings' AS table_name, landed_at::DATE - read_at::DATE AS days
    FROM sensor_readings
    UNION ALL
    SELECT 'aircraft_utilization', loaded_at::DATE - timeid FROM aircraft_utilization
    UNION ALL
    SELECT 'operation_interruptions', recorded_at::DATE - starttime::DATE
    FROM operation_interruptions
)
SELECT table_name, days::INTEGER AS days_late, count(*) AS n_rows, arrived_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY days) AS arrived_share
    FROM delays
    WHERE days IS NOT NULL
)
GROUP BY ALL
