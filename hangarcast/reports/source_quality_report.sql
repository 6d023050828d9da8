WITH fleet AS (SELECT DISTINCT aircraftid FROM aircraft_utilization)
SELECT 'sensor_readings' AS table_name, 'null_time' AS check_name, count(*) AS n_rows,
    count(*) FILTER (read_at IS NULL) AS n_flagged
FROM sensor_readings
UNION ALL
SELECT 'sensor_readings', 'null_value', count(*), count(*) FILTER (sensor_value IS NULL)
FROM sensor_readings
UNION ALL
SELECT 'sensor_readings', 'unknown_aircraft', count(*),
    count(*) FILTER (aircraftid NOT IN (FROM fleet))
FROM sensor_readings
UNION ALL
SELECT 'aircraft_utilization', 'null_measure', count(*),
    count(*) FILTER (flighthours IS NULL OR flightcycles IS NULL OR delayedminutes IS NULL)
FROM aircraft_utilization
UNION ALL
SELECT 'aircraft_utilization', 'out_of_range', count(*),
    count(*) FILTER (flighthours NOT BETWEEN 0 AND 24 OR flightcycles < 0 OR delayedminutes < 0)
FROM aircraft_utilization
UNION ALL
SELECT 'aircraft_utilization', 'repeated_key', count(*),
    count(*) - count(DISTINCT (aircraftid, timeid))
FROM aircraft_utilization
UNION ALL
SELECT 'operation_interruptions', 'null_field', count(*),
    count(*) FILTER (aircraftregistration IS NULL OR starttime IS NULL OR subsystem IS NULL)
FROM operation_interruptions
UNION ALL
SELECT 'operation_interruptions', 'unknown_aircraft', count(*),
    count(aircraftregistration) FILTER (aircraftregistration NOT IN (FROM fleet))
FROM operation_interruptions
