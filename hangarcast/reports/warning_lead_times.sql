SELECT e.aircraftid, e.timeid, count(prediction) AS n_scored,
    count(*) FILTER (prediction = 'Maintenance') AS n_warnings,
    (e.timeid - min(s.timeid) FILTER (prediction = 'Maintenance'))::INTEGER AS lead_days
FROM event_days e
LEFT JOIN current_scores s ON s.aircraftid = e.aircraftid AND e.timeid - s.timeid BETWEEN 0 AND 6
GROUP BY e.aircraftid, e.timeid
