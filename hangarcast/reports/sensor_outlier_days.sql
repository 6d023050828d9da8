WITH marked AS (
    SELECT *,
        abs(sensor_value - avg(sensor_value) OVER own) > 4 * stddev_samp(sensor_value) OVER own
            AND min(sensor_value) OVER own < max(sensor_value) OVER own AS is_outlier
    FROM dated_readings
    WHERE sensor_value IS NOT NULL
    WINDOW own AS (PARTITION BY aircraftid)
)
SELECT aircraftid, timeid, count(*) AS n_values, count(*) FILTER (is_outlier) AS n_outliers,
    avg(sensor_value) AS avg_value,
    avg(sensor_value) FILTER (NOT is_outlier) AS avg_without_outliers
FROM marked
GROUP BY ALL
HAVING n_outliers > 0
