SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes FROM aircraft_utilization
