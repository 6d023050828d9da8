WITH placed AS (
    SELECT d.aircraftid, d.timeid,
        min(e.timeid) FILTER (e.timeid >= d.timeid) AS next_event,
        max(e.timeid) FILTER (e.timeid < d.timeid) AS last_event
    FROM latest_utilization d LEFT JOIN event_days e USING (aircraftid)
    GROUP BY ALL
)
SELECT d.aircraftid, d.timeid,
    (next_event - d.timeid)::INTEGER AS days_to_next,
    (d.timeid - last_event)::INTEGER AS days_since_last,
    sum(coalesce(flighthours, 0)) AS hours_since,
    sum(coalesce(flightcycles, 0))::BIGINT AS cycles_since
FROM placed d JOIN latest_utilization u USING (aircraftid)
WHERE u.timeid <= d.timeid AND (last_event IS NULL OR u.timeid > last_event)
GROUP BY ALL
