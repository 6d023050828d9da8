-- The terms in which the jobs' SQL files are written.
WITH RECURSIVE

-- Every landed file, with its aircraft, lines and header fields.
landed_files AS (
    SELECT *, string_split(lower(lines[1]), ';') AS header
    FROM (
        SELECT file_name, landed_at, file_text,
            CASE WHEN length(file_name) >= 10 AND right(file_name, 4) = '.csv'
                THEN left(right(file_name, 10), 6) END AS aircraftid,
            regexp_split_to_array(file_text, '\r?\n') AS lines
        FROM sensor_files
    )
),
checked_files AS (
    SELECT *,
        CASE WHEN aircraftid IS NULL THEN 'not_flight_file'
            WHEN file_text = '' THEN 'empty_file'
            WHEN len([name FOR name IN header IF name = 'date']) <> 1
                OR len([name FOR name IN header IF name = 'value']) <> 1 THEN 'bad_header'
        END AS file_fault
    FROM landed_files
),
file_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND left(date_text, 4) <> '0000' THEN try_cast(date_text AS TIMESTAMP) END AS read_at,
        CASE WHEN regexp_full_match(value_text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS sensor_value
    FROM (
        SELECT file_name, aircraftid, landed_at, raw_line,
            len(string_split(raw_line, ';')) = len(header) AS fits_header,
            string_split(raw_line, ';')[list_position(header, 'date')] AS date_text,
            string_split(raw_line, ';')[list_position(header, 'value')] AS value_text
        FROM (SELECT *, unnest(lines[2:]) AS raw_line FROM checked_files WHERE file_fault IS NULL)
        WHERE raw_line <> ''
    )
),
file_readings AS (
    SELECT file_name, aircraftid, read_at::DATE AS timeid, read_at, sensor_value, landed_at
    FROM file_lines
    WHERE fits_header AND read_at IS NOT NULL
),

-- The archive's readings by aircraft-day.
dated_readings AS (
    SELECT *, read_at::DATE AS timeid FROM sensor_readings WHERE read_at IS NOT NULL
),
sensor_days AS (
    SELECT aircraftid, timeid, count(*) AS n_readings, count(sensor_value) AS n_values,
        avg(sensor_value) AS avg_value
    FROM dated_readings
    GROUP BY ALL
),

-- What the warehouse said last about each aircraft-day.
latest_utilization AS (
    SELECT * FROM aircraft_utilization
    QUALIFY row_number() OVER (PARTITION BY aircraftid, timeid ORDER BY loaded_at DESC) = 1
),

-- Interruptions of the predicted subsystem, and the label of every day in the warehouse.
subsystem_events AS (
    SELECT aircraftregistration AS aircraftid, starttime::DATE AS timeid, recorded_at
    FROM operation_interruptions
    WHERE subsystem = '3453' AND aircraftregistration IS NOT NULL AND starttime IS NOT NULL
),
event_days AS (SELECT DISTINCT aircraftid, timeid FROM subsystem_events),
day_labels AS (
    SELECT aircraftid, timeid,
        CASE WHEN EXISTS (
            SELECT 1 FROM event_days e
            WHERE e.aircraftid = u.aircraftid AND e.timeid BETWEEN u.timeid AND u.timeid + 6
        ) THEN 'Maintenance' ELSE 'NonMaintenance' END AS label
    FROM latest_utilization u
),

-- The matrix keeps all utilization rows; complete days are one per aircraft-day, without nulls.
matrix_rows AS (
    SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, label
    FROM aircraft_utilization
    JOIN sensor_days USING (aircraftid, timeid)
    JOIN day_labels USING (aircraftid, timeid)
),
complete_days AS (
    SELECT aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value, label
    FROM latest_utilization
    JOIN sensor_days USING (aircraftid, timeid)
    JOIN day_labels USING (aircraftid, timeid)
    WHERE flighthours + flightcycles + delayedminutes + avg_value IS NOT NULL
),

-- The saved matrix, typed.
saved_rows AS (
    SELECT row_id, label, features[1] AS flighthours, features[2] AS flightcycles,
        features[3] AS delayedminutes, features[4] AS avg_value,
        len(features) = 4 AND features[2] = floor(features[2])
            AND features[2] BETWEEN -2147483648 AND 2147483647 AS has_features
    FROM (
        SELECT row_id, label, [
            try_cast(field AS DOUBLE)
            FOR field IN [flighthours, flightcycles, delayedminutes, avg_value]
            IF regexp_full_match(field, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE))
        ] AS features
        FROM stored_matrix
    )
),
usable_rows AS (
    SELECT * EXCLUDE (has_features) FROM saved_rows
    WHERE has_features AND label IN ('NonMaintenance', 'Maintenance')
),

-- Each request once, and its features from the archive.
requests AS (
    SELECT DISTINCT request_id, aircraftid, requested_at,
        CASE WHEN regexp_full_match(request_day, '\d{4}-\d\d-\d\d')
            AND left(request_day, 4) <> '0000' THEN try_cast(request_day AS DATE) END AS timeid
    FROM prediction_requests
),
requests_with_features AS (
    SELECT request_id, aircraftid, timeid, flighthours, flightcycles, delayedminutes, avg_value,
        CASE WHEN aircraftid IS NULL OR timeid IS NULL THEN 'bad_request'
            WHEN loaded_at IS NULL THEN 'no_utilization'
            WHEN avg_value IS NULL THEN 'no_sensor'
            WHEN flighthours + flightcycles + delayedminutes IS NULL THEN 'null_feature'
            ELSE 'ok' END AS status
    FROM requests
    LEFT JOIN latest_utilization USING (aircraftid, timeid)
    LEFT JOIN sensor_days USING (aircraftid, timeid)
),

-- The same from the rows that had arrived when the request was made.
seen_version AS (
    SELECT request_id, loaded_at, flighthours, flightcycles, delayedminutes
    FROM requests JOIN aircraft_utilization USING (aircraftid, timeid)
    WHERE loaded_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY loaded_at DESC) = 1
),
seen_readings AS (
    SELECT request_id, avg(sensor_value) AS avg_value, count(sensor_value) AS n_values
    FROM requests JOIN dated_readings USING (aircraftid, timeid)
    WHERE landed_at <= requested_at
    GROUP BY ALL
),
requests_as_asked AS (
    SELECT request_id, flighthours, flightcycles, delayedminutes, avg_value,
        coalesce(n_values, 0) AS n_values,
        CASE WHEN aircraftid IS NULL OR timeid IS NULL THEN 'bad_request'
            WHEN loaded_at IS NULL THEN 'no_utilization'
            WHEN avg_value IS NULL THEN 'no_sensor'
            WHEN flighthours + flightcycles + delayedminutes IS NULL THEN 'null_feature'
            ELSE 'ok' END AS status
    FROM requests
    LEFT JOIN seen_version USING (request_id)
    LEFT JOIN seen_readings USING (request_id)
),

-- The saved trees, and every node that a complete day or a usable row passes in them.
tree_nodes AS (
    SELECT *, n_maintenance / (n_nonmaintenance + n_maintenance) AS risk,
        if(n_maintenance > n_nonmaintenance, 'Maintenance', 'NonMaintenance') AS prediction,
        list_position(['flighthours', 'flightcycles', 'delayedminutes', 'avg_value'], feature)
            AS feature_no
    FROM stored_tree
),
day_visits AS (
    SELECT aircraftid, timeid, [flighthours, flightcycles, delayedminutes, avg_value] AS features,
        unnest((SELECT list(node_id) FROM stored_tree WHERE node_depth = 0)) AS node_id
    FROM complete_days
    UNION ALL
    SELECT aircraftid, timeid, features, if(features[feature_no] <= threshold, left_id, right_id)
    FROM day_visits JOIN tree_nodes USING (node_id)
    WHERE NOT is_leaf
),
row_visits AS (
    SELECT row_id, label, [flighthours, flightcycles, delayedminutes, avg_value] AS features,
        unnest((SELECT list(node_id) FROM stored_tree WHERE node_depth = 0)) AS node_id
    FROM usable_rows
    UNION ALL
    SELECT row_id, label, features, if(features[feature_no] <= threshold, left_id, right_id)
    FROM row_visits JOIN tree_nodes USING (node_id)
    WHERE NOT is_leaf
),
scored_days AS (
    SELECT complete_days.*, model_name, node_id AS leaf_id, risk, prediction
    FROM complete_days
    JOIN day_visits USING (aircraftid, timeid)
    JOIN tree_nodes USING (node_id)
    WHERE is_leaf
),
current_scores AS (SELECT * FROM scored_days WHERE model_name = 'current'),
scored_rows AS (SELECT * FROM row_visits JOIN tree_nodes USING (node_id) WHERE is_leaf)

