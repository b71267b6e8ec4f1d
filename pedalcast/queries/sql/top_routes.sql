SELECT
    place_id,
    (
        row_number() OVER (PARTITION BY place_id ORDER BY count(*) DESC, start_station_id, end_station_id)
    )::INT AS route_rank,
    start_station_id, end_station_id, count(*) AS total_rides,
    count(*) FILTER (member_casual = 'casual') AS casual_rides,
    list_sort(list(duration))[(count(*) + 1) // 2] AS median_duration
FROM (${rides_clean})
GROUP BY place_id, start_station_id, end_station_id
QUALIFY route_rank <= 10
