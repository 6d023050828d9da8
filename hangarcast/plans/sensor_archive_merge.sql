WITH accepted AS (
    SELECT *,
        if(file_name IN (SELECT file_name FROM sensor_readings), 'replaced', 'inserted')
            AS merge_action
    FROM file_readings f
    WHERE NOT EXISTS (
        SELECT 1 FROM sensor_readings r
        WHERE r.file_name = f.file_name AND r.landed_at >= f.landed_at
    )
),
merged AS (
    SELECT file_name, aircraftid, merge_action, sensor_value, landed_at FROM accepted
    UNION ALL
    SELECT file_name, aircraftid, 'kept', sensor_value, landed_at FROM sensor_readings
    WHERE file_name NOT IN (SELECT file_name FROM accepted)
)
SELECT file_name, aircraftid, merge_action, count(*) AS n_readings,
    avg(sensor_value) AS avg_value, max(landed_at) AS landed_at
FROM merged
GROUP BY ALL
