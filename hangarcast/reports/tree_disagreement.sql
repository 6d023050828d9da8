SELECT other.model_name, date_trunc('month', timeid)::DATE AS month_start, count(*) AS n_days,
    count(*) FILTER (other.prediction = label AND champion.prediction <> label) AS n_wins,
    count(*) FILTER (other.prediction <> label AND champion.prediction = label) AS n_losses,
    (n_wins - n_losses) / sqrt(nullif(n_wins + n_losses, 0)) AS z_score
FROM scored_days other JOIN current_scores champion USING (aircraftid, timeid, label)
WHERE other.model_name <> 'current'
GROUP BY other.model_name, month_start
