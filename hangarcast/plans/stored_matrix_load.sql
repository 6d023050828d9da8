SELECT row_id,
    CASE WHEN has_features THEN [flighthours, flightcycles, delayedminutes, avg_value] END
        AS features,
    CASE s.label WHEN 'NonMaintenance' THEN 0 WHEN 'Maintenance' THEN 1 END AS label,
    CASE WHEN s.label IS NULL OR s.label NOT IN ('NonMaintenance', 'Maintenance') THEN 'bad_label'
        WHEN has_features THEN 'ok'
        ELSE 'bad_feature' END AS status
FROM saved_rows s
