WITH intervals AS (
    SELECT *,
        date_diff('second', lag(read_at) OVER flight, read_at) AS seconds
    FROM sensor_readings
    WINDOW flight AS (PARTITION BY aircraftid, file_name ORDER BY read_at)
)
SELECT aircraftid, file_name, count(*) AS n_readings, min(sensor_value) AS min_value,
    max(sensor_value) AS max_value, avg(sensor_value) AS avg_value, min(read_at) AS first_at,
    max(read_at) AS last_at, count(*) FILTER (seconds > 300) AS n_gaps,
    max(nullif(seconds, 0)) AS max_interval_seconds
FROM intervals
GROUP BY ALL
