SELECT timeid,
    (row_number() OVER (PARTITION BY timeid ORDER BY risk DESC, flighthours DESC, aircraftid))
        ::INTEGER AS risk_rank,
    aircraftid, risk, avg_value
FROM current_scores
QUALIFY risk_rank <= 10
