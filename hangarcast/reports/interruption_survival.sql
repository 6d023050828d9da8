WITH spells AS (
    SELECT next_day IS NOT NULL AS is_event,
        coalesce(next_day, (SELECT max(starttime)::DATE FROM operation_interruptions)) - timeid
            AS days
    FROM (
        SELECT timeid, lead(timeid) OVER (PARTITION BY aircraftid ORDER BY timeid) AS next_day
        FROM event_days
    )
),
lengths AS (
    SELECT days::INTEGER AS spell_days,
        (SELECT count(*) FROM spells longer WHERE longer.days >= s.days) AS n_at_risk,
        count(*) FILTER (is_event) AS n_events, count(*) FILTER (NOT is_event) AS n_censored
    FROM spells s
    GROUP BY days
)
SELECT *, product(1 - n_events / n_at_risk) OVER (ORDER BY spell_days) AS survival FROM lengths
