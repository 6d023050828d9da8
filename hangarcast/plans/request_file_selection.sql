SELECT file_name, f.aircraftid, count(*) AS n_requests, min(request_id) AS first_request_id
FROM landed_files f
JOIN requests r ON r.aircraftid = f.aircraftid AND strftime(timeid, '%d%m%y') = left(file_name, 6)
GROUP BY ALL
