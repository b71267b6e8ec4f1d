WITH rides AS (${rides_clean})
SELECT
    place_id, start_station_id AS station_id, start_station_name AS name, start_lat AS latitude, start_lng AS longitude,
    started_at AS instant, TRUE AS departs
FROM rides
UNION ALL
SELECT place_id, end_station_id, end_station_name, end_lat, end_lng, ended_at, FALSE FROM rides
