WITH RECURSIVE visits AS (
    SELECT aircraftid, timeid, [flighthours, flightcycles, delayedminutes, avg_value] AS features,
        (SELECT node_id FROM stored_tree WHERE node_depth = 0 AND model_name = 'current') AS node_id,
        1::DOUBLE AS weight
    FROM latest_utilization LEFT JOIN sensor_days USING (aircraftid, timeid)
    UNION ALL
    SELECT aircraftid, timeid, features, child_id, weight * if(features[feature_no] IS NULL, share, 1)
    FROM visits JOIN (
        SELECT p.node_id, p.feature_no, p.threshold, c.node_id AS child_id,
            c.node_id = p.left_id AS is_left,
            (c.n_nonmaintenance + c.n_maintenance)
                / sum(c.n_nonmaintenance + c.n_maintenance) OVER (PARTITION BY p.node_id) AS share
        FROM tree_nodes p JOIN tree_nodes c ON c.node_id IN (p.left_id, p.right_id)
        WHERE NOT p.is_leaf
    ) USING (node_id)
    WHERE features[feature_no] IS NULL OR (features[feature_no] <= threshold) = is_left
)
SELECT aircraftid, timeid, any_value(4 - list_count(features))::INTEGER AS n_missing,
    count(*)::INTEGER AS n_leaves, sum(weight * n.risk) AS risk, min(n.risk) AS min_risk,
    max(n.risk) AS max_risk,
    if(sum(weight * n.risk) > 0.5 + 1e-13, 'Maintenance', 'NonMaintenance') AS prediction
FROM visits JOIN tree_nodes n USING (node_id)
WHERE is_leaf AND list_count(features) < 4
GROUP BY aircraftid, timeid
