WITH accepted AS (
    SELECT * FROM file_readings f
    WHERE NOT EXISTS (
        SELECT 1 FROM sensor_readings r
        WHERE r.file_name = f.file_name AND r.landed_at >= f.landed_at
    )
),
both_archives AS (
    SELECT aircraftid, timeid, sensor_value, false AS in_old, true AS in_new FROM accepted
    UNION ALL
    SELECT aircraftid, timeid, sensor_value, true, file_name NOT IN (SELECT file_name FROM accepted)
    FROM dated_readings
),
both_means AS (
    SELECT aircraftid, timeid,
        CASE WHEN NOT bool_or(in_old) THEN 'inserted' WHEN NOT bool_or(in_new) THEN 'deleted'
            WHEN bool_or(in_old <> in_new) THEN 'updated' ELSE 'unchanged' END AS change_type,
        avg(sensor_value) FILTER (in_old) AS old_avg_value,
        avg(sensor_value) FILTER (in_new) AS avg_value
    FROM both_archives
    GROUP BY aircraftid, timeid
),
both_predictions AS (
    WITH RECURSIVE visits AS (
        SELECT aircraftid, timeid, is_old,
            [flighthours, flightcycles, delayedminutes, if(is_old, old_avg_value, avg_value)]
                AS features,
            (SELECT node_id FROM stored_tree WHERE node_depth = 0 AND model_name = 'current')
                AS node_id
        FROM (SELECT *, unnest([true, false]) AS is_old FROM both_means)
        JOIN latest_utilization USING (aircraftid, timeid)
        UNION ALL
        SELECT aircraftid, timeid, is_old, features,
            if(features[feature_no] <= threshold, left_id, right_id)
        FROM visits JOIN tree_nodes USING (node_id)
        WHERE NOT is_leaf
    )
    SELECT aircraftid, timeid, max(prediction) FILTER (is_old) AS old_prediction,
        max(prediction) FILTER (NOT is_old) AS prediction
    FROM visits JOIN tree_nodes USING (node_id)
    WHERE is_leaf AND list_count(features) = 4
    GROUP BY aircraftid, timeid
)
SELECT aircraftid, timeid, change_type, old_avg_value, old_prediction, avg_value,
    if(change_type = 'deleted', NULL, label) AS label, prediction
FROM both_means
JOIN day_labels USING (aircraftid, timeid)
LEFT JOIN both_predictions USING (aircraftid, timeid)
