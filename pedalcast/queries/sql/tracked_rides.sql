SELECT *, ride_id AS identity, (rideable_type, started_at, ended_at, start_station_name, end_station_name) AS checked
FROM (${rides_by_run})
