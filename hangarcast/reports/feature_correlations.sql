WITH variables (position, name) AS (
    VALUES (1, 'flighthours'), (2, 'flightcycles'), (3, 'delayedminutes'), (4, 'avg_value'),
        (5, 'label')
),
vectors AS (
    SELECT [flighthours, flightcycles, delayedminutes, avg_value, if(label = 'Maintenance', 1, 0)]
        AS v
    FROM usable_rows
)
SELECT a.name AS variable_a, b.name AS variable_b, (SELECT count(*) FROM vectors) AS n_rows, (
    SELECT CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
    FROM (SELECT v[a.position] AS x, v[b.position] AS y FROM vectors)
) AS correlation
FROM variables a JOIN variables b ON a.position < b.position
