WITH episodes AS (
    SELECT aircraftid, min(timeid) AS first_day, max(timeid) AS last_day, count(*) AS n_days,
        max(risk) AS max_risk
    FROM (
        SELECT *,
            timeid - (row_number() OVER (PARTITION BY aircraftid ORDER BY timeid))::INTEGER AS run
        FROM current_scores
        WHERE prediction = 'Maintenance'
    )
    GROUP BY aircraftid, run
)
SELECT *, EXISTS (
    SELECT 1 FROM event_days e
    WHERE e.aircraftid = episodes.aircraftid AND e.timeid BETWEEN first_day AND last_day + 6
) AS confirmed
FROM episodes
