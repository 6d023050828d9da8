SELECT request_id, aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, status
FROM requests_with_features
