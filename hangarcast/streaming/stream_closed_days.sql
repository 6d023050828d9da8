SELECT aircraftid, timeid, count(*) FILTER (on_time) AS n_on_time,
    count(*) FILTER (NOT on_time) AS n_late, avg(sensor_value) FILTER (on_time) AS avg_value
FROM (SELECT *, landed_at < timeid + 3 AS on_time FROM dated_readings)
GROUP BY ALL
