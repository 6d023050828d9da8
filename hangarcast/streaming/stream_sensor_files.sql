SELECT aircraftid, timeid, count(DISTINCT file_name) AS n_files, count(sensor_value) AS n_values,
    avg(sensor_value) AS avg_value
FROM file_readings
GROUP BY ALL
