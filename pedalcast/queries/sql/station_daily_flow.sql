WITH levels AS (
    SELECT *, sum(if(departs, 1, -1)) OVER (PARTITION BY place_id, station_id, instant::DATE ORDER BY instant) AS excess
    FROM (${station_sightings})
)
SELECT
    place_id, station_id, instant::DATE AS ride_day,
    count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
    arrivals - departures AS net_flow, greatest(max(excess), 0)::BIGINT AS bikes_needed
FROM levels
GROUP BY place_id, station_id, ride_day
