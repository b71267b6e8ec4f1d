SELECT
    place_id, started_at::DATE AS ride_day, comfort_index, count(*) AS total_rides,
    count(*) FILTER (member_casual = 'member') AS member_rides,
    count(*) FILTER (member_casual = 'casual') AS casual_rides
FROM (${rides_with_weather})
GROUP BY ALL
