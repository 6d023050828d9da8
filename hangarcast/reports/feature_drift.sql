WITH baseline AS (
    SELECT unnest(['flighthours', 'flightcycles', 'delayedminutes', 'avg_value']) AS feature,
        round(unnest([flighthours, flightcycles, delayedminutes, avg_value]), 6) AS value
    FROM usable_rows
),
observed AS (
    SELECT date_trunc('month', timeid)::DATE AS month_start,
        unnest(['flighthours', 'flightcycles', 'delayedminutes', 'avg_value']) AS feature,
        round(unnest([flighthours, flightcycles, delayedminutes, avg_value]), 6) AS value
    FROM complete_days
),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM baseline GROUP BY ALL)
),
expected_bins AS (
    SELECT feature, count(*) AS n, histogram(len([e FOR e IN edges IF e < value])) AS counts
    FROM baseline JOIN deciles USING (feature)
    GROUP BY feature
),
observed_bins AS (
    SELECT feature, month_start, count(*) AS n_days,
        histogram(len([e FOR e IN edges IF e < value])) AS counts
    FROM observed LEFT JOIN deciles USING (feature)
    GROUP BY feature, month_start
),
shares AS (
    SELECT feature, month_start, n_days,
        (coalesce(o.counts[bin], 0) + 1) / (n_days + 10) AS p,
        (coalesce(x.counts[bin], 0) + 1) / (n + 10) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM observed_bins) o
    LEFT JOIN expected_bins x USING (feature)
)
SELECT feature, month_start, n_days, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
