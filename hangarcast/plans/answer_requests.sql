WITH RECURSIVE named_means AS (
    SELECT aircraftid, left(file_name, 6) AS stamp, avg(sensor_value) AS avg_value
    FROM file_readings
    GROUP BY ALL
),
found AS (
    SELECT *,
        CASE WHEN aircraftid IS NULL OR timeid IS NULL THEN 'bad_request'
            WHEN loaded_at IS NULL THEN 'no_utilization'
            WHEN avg_value IS NULL THEN 'no_sensor'
            WHEN flighthours + flightcycles + delayedminutes IS NULL THEN 'null_feature'
            ELSE 'ok' END AS status
    FROM (SELECT *, strftime(timeid, '%d%m%y') AS stamp FROM requests)
    LEFT JOIN latest_utilization USING (aircraftid, timeid)
    LEFT JOIN named_means USING (aircraftid, stamp)
),
visits AS (
    SELECT request_id, [flighthours, flightcycles, delayedminutes, avg_value] AS features,
        (SELECT node_id FROM stored_tree WHERE model_name = 'current' AND node_depth = 0) AS node_id
    FROM found
    WHERE status = 'ok'
    UNION ALL
    SELECT request_id, features, if(features[feature_no] <= threshold, left_id, right_id)
    FROM visits JOIN tree_nodes USING (node_id)
    WHERE NOT is_leaf
)
SELECT request_id, aircraftid, timeid, status, features[1] AS flighthours,
    features[2]::INTEGER AS flightcycles, features[3] AS delayedminutes, features[4] AS avg_value,
    prediction
FROM found
LEFT JOIN (SELECT * FROM visits JOIN tree_nodes USING (node_id) WHERE is_leaf) USING (request_id)
