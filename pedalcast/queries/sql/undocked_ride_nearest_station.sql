WITH undocked AS (
    SELECT ride_id, place_id, end_lat, end_lng FROM rides_raw
    WHERE coalesce(end_station_id, '') IN ${missing_markers}
        AND end_lat::VARCHAR NOT IN ${missing_markers} AND end_lng::VARCHAR NOT IN ${missing_markers}
        AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND NOT (end_lat = 0 AND end_lng = 0)
),
stations AS (
    SELECT place_id, station_id, latitude AS start_lat, longitude AS start_lng FROM (${station_directory})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
),
nearest AS (
    SELECT place_id, end_lat, end_lng, station_id, 1000 * ${great_circle_km} AS metres
    FROM undocked JOIN stations USING (place_id)
    WHERE metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY place_id, end_lat, end_lng ORDER BY metres, station_id) = 1
)
SELECT undocked.*, station_id AS nearest_station_id, round(metres)::INT AS distance_m
FROM undocked LEFT JOIN nearest USING (place_id, end_lat, end_lng)
