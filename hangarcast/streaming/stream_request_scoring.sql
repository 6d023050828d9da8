SELECT request_id, status, risk, prediction
FROM requests_with_features LEFT JOIN current_scores USING (aircraftid, timeid)
