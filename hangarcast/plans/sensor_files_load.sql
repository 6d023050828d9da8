SELECT file_name, aircraftid, timeid, read_at, sensor_value FROM file_readings
