SELECT coalesce(d.aircraftid, 'ALL') AS aircraftid, coalesce(d.year_month, 'ALL') AS year_month,
    count(*) AS n_days, count(*) FILTER (label = 'Maintenance') AS n_maintenance_days,
    sum(flighthours) AS flighthours, sum(flightcycles)::BIGINT AS flightcycles,
    sum(delayedminutes) AS delayedminutes
FROM (
    SELECT *, strftime(timeid, '%Y-%m') AS year_month
    FROM latest_utilization JOIN day_labels USING (aircraftid, timeid)
) d
GROUP BY CUBE (d.aircraftid, d.year_month)
