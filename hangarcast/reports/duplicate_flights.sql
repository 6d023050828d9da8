WITH flights AS (
    SELECT file_name, aircraftid, landed_at, min(read_at) AS first_at, count(*) AS n_readings,
        list((read_at, sensor_value) ORDER BY read_at, sensor_value) AS content
    FROM file_readings
    GROUP BY ALL
)
SELECT file_name, aircraftid, first_at, n_readings,
    first(file_name) OVER (PARTITION BY aircraftid, content ORDER BY landed_at, file_name)
        AS original_file
FROM flights
QUALIFY file_name <> original_file
