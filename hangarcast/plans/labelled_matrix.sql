SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, label
FROM matrix_rows
