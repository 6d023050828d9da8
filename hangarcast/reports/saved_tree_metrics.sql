SELECT model_name, count(*) AS n_rows,
    count(*) FILTER (NOT positive AND hit) AS tnm, count(*) FILTER (NOT positive AND NOT hit) AS fm,
    count(*) FILTER (positive AND NOT hit) AS fnm, count(*) FILTER (positive AND hit) AS tm,
    avg(hit::INTEGER) AS accuracy, avg(1 - hit::INTEGER) AS test_error,
    avg(hit::INTEGER) FILTER (prediction = 'NonMaintenance') AS precision_nm,
    avg(hit::INTEGER) FILTER (prediction = 'Maintenance') AS precision_m,
    avg(hit::INTEGER) FILTER (NOT positive) AS recall_nm,
    avg(hit::INTEGER) FILTER (positive) AS recall_m,
    greatest(avg(positive::INTEGER), avg(1 - positive::INTEGER)) AS majority_share
FROM (SELECT *, label = prediction AS hit, label = 'Maintenance' AS positive FROM scored_rows)
GROUP BY model_name
