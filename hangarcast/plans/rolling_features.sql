WITH usage AS (
    SELECT d.aircraftid, d.timeid, count(*) AS n_days, sum(w.flighthours) AS flighthours_7d,
        sum(w.flightcycles)::BIGINT AS flightcycles_7d, sum(w.delayedminutes) AS delayedminutes_7d
    FROM latest_utilization d
    JOIN latest_utilization w ON w.aircraftid = d.aircraftid AND d.timeid - w.timeid BETWEEN 0 AND 6
    GROUP BY ALL
),
levels AS (
    SELECT d.aircraftid, d.timeid,
        avg(sensor_value) FILTER (d.timeid - r.timeid < 7) AS avg_value_7d,
        avg(sensor_value) FILTER (d.timeid - r.timeid >= 7) AS avg_value_prev_7d
    FROM latest_utilization d
    JOIN dated_readings r ON r.aircraftid = d.aircraftid AND d.timeid - r.timeid BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT * FROM usage LEFT JOIN levels USING (aircraftid, timeid)
