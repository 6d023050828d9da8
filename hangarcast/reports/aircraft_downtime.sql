WITH spans AS (
    SELECT aircraftregistration AS aircraftid, subsystem, starttime,
        starttime + to_minutes(duration_minutes) AS endtime
    FROM operation_interruptions
    WHERE aircraftregistration IS NOT NULL AND starttime IS NOT NULL AND duration_minutes > 0
),
borders AS (
    SELECT DISTINCT aircraftid, unnest(
        [starttime, endtime] || range(date_trunc('month', starttime), endtime, INTERVAL 1 MONTH)
    ) AS since
    FROM spans
),
stretches AS (
    SELECT aircraftid, date_trunc('month', since)::DATE AS month_start, since, till,
        date_diff('second', since, till) AS length,
        bool_and(subsystem IS NOT DISTINCT FROM '3453') AS is_avoidable
    FROM (SELECT *, lead(since) OVER (PARTITION BY aircraftid ORDER BY since) AS till FROM borders)
    JOIN spans USING (aircraftid)
    WHERE starttime <= since AND till <= endtime
    GROUP BY aircraftid, since, till
)
SELECT aircraftid, month_start, count(*) FILTER (since IS DISTINCT FROM last_till) AS n_outages,
    sum(length)::BIGINT AS down_seconds,
    sum(if(is_avoidable, length, 0))::BIGINT AS avoidable_seconds,
    1 - sum(length) / (86400 * day(last_day(month_start))) AS availability
FROM (
    SELECT *, lag(till) OVER (PARTITION BY aircraftid, month_start ORDER BY since) AS last_till
    FROM stretches
)
GROUP BY aircraftid, month_start
