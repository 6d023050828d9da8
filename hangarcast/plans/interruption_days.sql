SELECT aircraftid, timeid, count(*) AS n_interruptions FROM subsystem_events GROUP BY ALL
