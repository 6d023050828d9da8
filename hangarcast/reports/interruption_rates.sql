WITH counts AS (
    SELECT subsystem, date_trunc('month', starttime)::DATE AS month_start,
        count(DISTINCT (aircraftregistration, starttime::DATE)) AS n_days,
        count(DISTINCT aircraftregistration) AS n_aircraft
    FROM operation_interruptions
    WHERE subsystem IS NOT NULL AND starttime IS NOT NULL
        AND aircraftregistration IN (SELECT aircraftid FROM aircraft_utilization)
    GROUP BY ALL
),
flown AS (
    SELECT date_trunc('month', timeid)::DATE AS month_start, sum(flighthours) AS hours
    FROM latest_utilization
    GROUP BY ALL
)
SELECT subsystem, month_start, n_days, n_aircraft, coalesce(hours, 0) AS fleet_hours,
    1000 * n_days / nullif(hours, 0) AS rate,
    (rank() OVER (PARTITION BY month_start ORDER BY n_days DESC))::INTEGER AS month_rank
FROM counts LEFT JOIN flown USING (month_start)
