WITH ranked AS (
    SELECT model_name, label = 'Maintenance' AS positive,
        rank() OVER (PARTITION BY model_name ORDER BY risk)
            + (count(*) OVER (PARTITION BY model_name, risk) - 1) / 2 AS mid_rank
    FROM scored_rows
),
totals AS (
    SELECT model_name, count(*) FILTER (positive) AS n_m, count(*) FILTER (NOT positive) AS n_nm,
        (sum(mid_rank) FILTER (positive) - n_m * (n_m + 1) / 2) / nullif(n_m * n_nm, 0) AS roc_auc
    FROM ranked
    GROUP BY model_name
),
cutoffs AS (
    SELECT DISTINCT model_name, unnest(range(101))::INTEGER AS threshold_pct FROM stored_tree
),
flagged AS (
    SELECT t.model_name, threshold_pct, count(row_id) AS n_flagged,
        count(*) FILTER (label = 'Maintenance') AS n_caught
    FROM cutoffs t
    LEFT JOIN scored_rows r ON r.model_name = t.model_name
        AND 100 * n_maintenance > threshold_pct * (n_maintenance + n_nonmaintenance)
    GROUP BY ALL
)
SELECT flagged.*, n_caught / nullif(n_flagged, 0) AS precision_m,
    n_caught / nullif(n_m, 0) AS recall_m,
    (n_flagged - n_caught) / nullif(n_nm, 0) AS false_alarm_rate, roc_auc
FROM flagged LEFT JOIN totals USING (model_name)
