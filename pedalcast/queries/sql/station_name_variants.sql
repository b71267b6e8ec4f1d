SELECT
    place_id, station_id, name AS station_name, count(*) AS sightings,
    min(instant) AS first_seen, max(instant) AS last_seen
FROM (${station_sightings})
GROUP BY place_id, station_id, name
QUALIFY count(*) OVER (PARTITION BY place_id, station_id) > 1
