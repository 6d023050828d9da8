SELECT file_name, aircraftid,
    CASE WHEN regexp_matches(file_name, '^\d{6}') THEN
        try_cast('20' || file_name[5:6] || '-' || file_name[3:4] || '-' || file_name[1:2] AS DATE)
    END AS file_day,
    strlen(file_text) AS n_bytes,
    EXISTS (SELECT 1 FROM aircraft_utilization u WHERE u.aircraftid = f.aircraftid) AS in_fleet,
    EXISTS (SELECT 1 FROM sensor_readings r WHERE r.file_name = f.file_name) AS already_loaded
FROM landed_files f
