SELECT
    place_id, rideable_type, count(*) AS n_rides, sum(km) AS total_km,
    avg(km) AS mean_km, sum(km) / sum(duration) * 60 AS speed_kmh
FROM (
    SELECT *, ${great_circle_km} AS km
    FROM (${rides_within_duration_limit})
    WHERE duration > 0 AND start_station_id <> end_station_id
        AND abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND NOT (start_lat = 0 AND start_lng = 0)
        AND abs(end_lat) <= 90 AND abs(end_lng) <= 180 AND NOT (end_lat = 0 AND end_lng = 0)
)
GROUP BY ALL
