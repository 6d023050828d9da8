SELECT aircraftid, timeid, avg_value,
    list_reduce(history, lambda level, mean: 0.25::DOUBLE * mean + 0.75::DOUBLE * level)
        AS smoothed_value
FROM (
    SELECT *, list(avg_value) OVER (PARTITION BY aircraftid ORDER BY timeid) AS history
    FROM sensor_days
    WHERE n_values > 0
)
