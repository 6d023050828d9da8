SELECT d.aircraftid, d.timeid, min(recorded_at) AS known_at,
    (min(recorded_at)::DATE - (d.timeid + 7))::INTEGER AS days_late
FROM latest_utilization d
JOIN subsystem_events e ON e.aircraftid = d.aircraftid AND e.timeid - d.timeid BETWEEN 0 AND 6
GROUP BY d.aircraftid, d.timeid
HAVING known_at >= d.timeid + 7
