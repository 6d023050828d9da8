SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, leaf_id, risk,
    prediction
FROM current_scores
