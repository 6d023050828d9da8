WITH pairs AS (
    SELECT s.timeid - e.timeid AS day_offset, avg_value
    FROM event_days e JOIN sensor_days s USING (aircraftid)
)
SELECT day_offset::INTEGER AS day_offset, count(avg_value) AS n_pairs, avg(avg_value) AS mean_level
FROM generate_series(-14, 7) AS offsets (day_offset) LEFT JOIN pairs USING (day_offset)
GROUP BY ALL
