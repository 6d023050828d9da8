SELECT request_id, flighthours, flightcycles, delayedminutes, avg_value, n_values, status
FROM requests_as_asked
