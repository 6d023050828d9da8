WITH fleet AS (SELECT DISTINCT aircraftid FROM aircraft_utilization),
mentions AS (
    SELECT 'sensor_readings' AS table_name, aircraftid FROM sensor_readings
    UNION ALL
    SELECT 'operation_interruptions', aircraftregistration FROM operation_interruptions
)
SELECT table_name, aircraftid, count(*) AS n_rows, (
    SELECT if(count(*) = 1, min(f.aircraftid), NULL) FROM fleet f
    WHERE upper(trim(f.aircraftid, ' ')) = upper(trim(m.aircraftid, ' '))
) AS likely_aircraftid
FROM mentions m
WHERE aircraftid IS NOT NULL AND aircraftid NOT IN (FROM fleet)
GROUP BY table_name, aircraftid
