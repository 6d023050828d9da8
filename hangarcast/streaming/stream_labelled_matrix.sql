SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, label
FROM latest_utilization
JOIN sensor_days USING (aircraftid, timeid)
JOIN day_labels USING (aircraftid, timeid)
