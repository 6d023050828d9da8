WITH twice_dated AS (
    SELECT aircraftid, sensor_value, timeid AS reading_day,
        CASE WHEN regexp_matches(file_name, '^\d{6}') THEN try_cast(
            '20' || file_name[5:6] || '-' || file_name[3:4] || '-' || file_name[1:2] AS DATE
        ) END AS name_day
    FROM dated_readings
    WHERE sensor_value IS NOT NULL
),
affected AS (
    SELECT DISTINCT aircraftid, unnest([reading_day, name_day]) AS timeid
    FROM twice_dated
    WHERE name_day IS DISTINCT FROM reading_day
),
by_reading AS (
    SELECT aircraftid, reading_day AS timeid, count(*) AS n, avg(sensor_value) AS mean
    FROM twice_dated
    GROUP BY ALL
),
by_name AS (
    SELECT aircraftid, name_day AS timeid, count(*) AS n, avg(sensor_value) AS mean
    FROM twice_dated
    GROUP BY ALL
)
SELECT aircraftid, timeid,
    coalesce(by_reading.n, 0) AS n_by_reading, by_reading.mean AS avg_by_reading,
    coalesce(by_name.n, 0) AS n_by_name, by_name.mean AS avg_by_name
FROM affected
LEFT JOIN by_reading USING (aircraftid, timeid)
LEFT JOIN by_name USING (aircraftid, timeid)
WHERE timeid IS NOT NULL
