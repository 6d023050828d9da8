WITH days AS (
    SELECT DISTINCT aircraftregistration AS aircraftid, subsystem, starttime::DATE AS timeid
    FROM operation_interruptions
),
series_starts AS (
    SELECT * FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM days e
        WHERE e.aircraftid = d.aircraftid AND e.subsystem = d.subsystem
            AND e.timeid BETWEEN d.timeid - 10 AND d.timeid - 1
    )
),
placed AS (
    SELECT aircraftid, subsystem, d.timeid, max(s.timeid) AS first_day
    FROM days d JOIN series_starts s USING (aircraftid, subsystem)
    WHERE s.timeid <= d.timeid
    GROUP BY ALL
)
SELECT aircraftid, subsystem, first_day, max(timeid) AS last_day, count(*) AS n_days
FROM placed
GROUP BY ALL
HAVING count(*) >= 2
