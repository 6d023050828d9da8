SELECT label, feature, count(*) AS n_rows, count(*) - count(value) AS n_null,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM (
    SELECT label,
        unnest(['flighthours', 'flightcycles', 'delayedminutes', 'avg_value']) AS feature,
        unnest([flighthours, flightcycles, delayedminutes, avg_value]) AS value
    FROM matrix_rows
)
GROUP BY ALL
