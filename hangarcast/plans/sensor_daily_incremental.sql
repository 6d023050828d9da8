SELECT aircraftid, timeid, count(sensor_value) AS n_values, avg(sensor_value) AS avg_value,
    count(DISTINCT date_trunc('month', landed_at)) AS n_batches, max(landed_at) AS last_landed_at
FROM dated_readings
GROUP BY ALL
