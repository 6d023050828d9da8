SELECT aircraftid, file_name, read_at, sensor_value, timeid, min(landed_at) AS landed_at,
    count(*) AS n_copies
FROM dated_readings
GROUP BY ALL
