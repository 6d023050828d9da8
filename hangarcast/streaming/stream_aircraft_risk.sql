SELECT aircraftid, timeid, avg_value, risk, prediction
FROM current_scores
QUALIFY timeid = max(timeid) OVER (PARTITION BY aircraftid)
