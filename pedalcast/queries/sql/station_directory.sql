SELECT
    place_id, station_id, first(name ORDER BY times_named DESC, name) AS station_name, count(DISTINCT name) AS n_names,
    list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude,
    list_sort(list(longitude))[(count(*) + 1) // 2] AS longitude,
    count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    min(instant) AS first_seen, max(instant) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY place_id, station_id, name) AS times_named FROM (${station_sightings}))
GROUP BY place_id, station_id
