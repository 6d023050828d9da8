SELECT aircraftid,
    count(*) FILTER (u.timeid IS NOT NULL AND s.timeid IS NOT NULL) AS n_both,
    count(*) FILTER (s.timeid IS NULL) AS n_utilization_only,
    count(*) FILTER (u.timeid IS NULL) AS n_sensor_only,
    count(*) FILTER (s.timeid IS NULL AND flightcycles > 0) AS n_flown_without_sensor
FROM latest_utilization u FULL JOIN sensor_days s USING (aircraftid, timeid)
GROUP BY ALL
