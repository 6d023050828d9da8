SELECT aircraftid, timeid, n_readings, n_values, avg_value FROM sensor_days
