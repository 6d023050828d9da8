SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, loaded_at, first_loaded_at,
    n_versions
FROM latest_utilization
JOIN (
    SELECT aircraftid, timeid, min(loaded_at) AS first_loaded_at,
        count(DISTINCT loaded_at) AS n_versions
    FROM aircraft_utilization
    GROUP BY ALL
) USING (aircraftid, timeid)
