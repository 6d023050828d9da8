SELECT aircraftid, day::DATE AS timeid, min(event_day - day::DATE)::INTEGER AS days_to_next
FROM (
    SELECT aircraftid, timeid AS event_day,
        unnest(generate_series(timeid - 6, timeid, INTERVAL 1 DAY)) AS day
    FROM event_days
)
GROUP BY ALL
