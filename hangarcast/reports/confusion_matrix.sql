WITH cells AS (
    SELECT DISTINCT model_name,
        unnest(['NonMaintenance', 'NonMaintenance', 'Maintenance', 'Maintenance']) AS label,
        unnest(['NonMaintenance', 'Maintenance', 'NonMaintenance', 'Maintenance']) AS prediction
    FROM stored_tree
)
SELECT model_name, label, prediction, count(row_id) AS n_rows
FROM cells LEFT JOIN scored_rows USING (model_name, label, prediction)
GROUP BY ALL
