SELECT aircraftid, timeid, node_depth, node_id, feature, threshold,
    features[feature_no] AS feature_value, feature_value <= threshold AS went_left
FROM (SELECT aircraftid, timeid, model_name FROM current_scores WHERE prediction = 'Maintenance')
JOIN day_visits USING (aircraftid, timeid)
JOIN tree_nodes USING (model_name, node_id)
WHERE NOT is_leaf
