WITH points AS (
    SELECT DISTINCT aircraftid, file_name, read_at, sensor_value
    FROM dated_readings
    WHERE sensor_value IS NOT NULL
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY aircraftid, file_name ORDER BY read_at, sensor_value)
        - row_number() OVER (PARTITION BY aircraftid, file_name, sensor_value ORDER BY read_at)
        AS run
    FROM points
)
SELECT aircraftid, file_name, min(read_at) AS first_at, max(read_at) AS last_at, sensor_value,
    count(*) AS n_points
FROM runs
GROUP BY aircraftid, file_name, sensor_value, run
HAVING n_points >= 6
