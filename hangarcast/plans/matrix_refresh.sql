WITH loads AS (
    SELECT aircraftid, timeid, min(loaded_at) AS first_load, max(loaded_at) AS last_load
    FROM aircraft_utilization
    GROUP BY ALL
),
landings AS (
    SELECT aircraftid, timeid, avg(sensor_value) AS avg_value, min(landed_at) AS first_landing,
        max(landed_at) AS last_landing
    FROM dated_readings
    GROUP BY ALL
),
compared AS (
    SELECT *,
        CASE WHEN greatest(first_load, first_landing) >= TIMESTAMP '2024-03-01' THEN NULL
            WHEN EXISTS (
                SELECT 1 FROM subsystem_events e
                WHERE e.aircraftid = u.aircraftid AND e.timeid BETWEEN u.timeid AND u.timeid + 6
                    AND e.recorded_at < TIMESTAMP '2024-03-01'
            ) THEN 'Maintenance'
            ELSE 'NonMaintenance' END AS old_label
    FROM latest_utilization u
    JOIN loads USING (aircraftid, timeid)
    JOIN landings USING (aircraftid, timeid)
    JOIN day_labels USING (aircraftid, timeid)
)
SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, label, old_label,
    CASE WHEN old_label IS NULL THEN 'inserted'
        WHEN greatest(last_load, last_landing) >= TIMESTAMP '2024-03-01' OR label <> old_label
            THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM compared
