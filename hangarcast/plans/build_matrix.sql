SELECT flighthours, flightcycles, delayedminutes, avg_value, label
FROM aircraft_utilization
JOIN (
    SELECT aircraftid, timeid, avg(sensor_value) AS avg_value FROM file_readings GROUP BY ALL
) USING (aircraftid, timeid)
JOIN day_labels USING (aircraftid, timeid)
