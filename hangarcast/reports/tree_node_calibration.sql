SELECT node_id, model_name, count(label) AS n_days,
    count(*) FILTER (label = 'Maintenance') AS n_positive,
    n_positive / nullif(n_days, 0) AS observed_risk, risk AS stored_risk
FROM tree_nodes
LEFT JOIN day_visits USING (node_id)
LEFT JOIN day_labels USING (aircraftid, timeid)
GROUP BY node_id, model_name, risk
