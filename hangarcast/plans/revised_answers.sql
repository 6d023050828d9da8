WITH RECURSIVE found AS (
    SELECT 'then' AS moment, * FROM requests_as_asked
    UNION ALL BY NAME
    SELECT 'now' AS moment, * FROM requests_with_features
),
visits AS (
    SELECT request_id, moment, [flighthours, flightcycles, delayedminutes, avg_value] AS features,
        (SELECT node_id FROM stored_tree WHERE model_name = 'current' AND node_depth = 0) AS node_id
    FROM found
    WHERE status = 'ok'
    UNION ALL
    SELECT request_id, moment, features, if(features[feature_no] <= threshold, left_id, right_id)
    FROM visits JOIN tree_nodes USING (node_id)
    WHERE NOT is_leaf
),
leaves AS (SELECT * FROM visits JOIN tree_nodes USING (node_id) WHERE is_leaf),
answers AS (
    SELECT request_id,
        max(coalesce(prediction, status)) FILTER (moment = 'then') AS answer_then,
        max(coalesce(prediction, status)) FILTER (moment = 'now') AS answer_now
    FROM found LEFT JOIN leaves USING (request_id, moment)
    GROUP BY ALL
)
SELECT request_id, aircraftid, timeid, requested_at, answer_then, answer_now
FROM requests JOIN answers USING (request_id)
WHERE answer_then <> answer_now
