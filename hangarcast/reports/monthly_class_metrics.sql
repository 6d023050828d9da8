SELECT model_name, date_trunc('month', timeid)::DATE AS month_start, count(*) AS n_days,
    avg(hit) AS accuracy, avg(1 - hit) AS test_error,
    greatest(avg(positive), avg(1 - positive)) AS majority_share,
    avg(hit) FILTER (prediction = 'Maintenance') AS precision_m,
    avg(hit) FILTER (label = 'Maintenance') AS recall_m,
    avg(hit) FILTER (prediction = 'NonMaintenance') AS precision_nm,
    avg(hit) FILTER (label = 'NonMaintenance') AS recall_nm
FROM (
    SELECT *, (label = prediction)::INTEGER AS hit, (label = 'Maintenance')::INTEGER AS positive
    FROM scored_days
)
GROUP BY ALL
