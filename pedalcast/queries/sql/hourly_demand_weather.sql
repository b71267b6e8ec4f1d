WITH rides AS (
    SELECT ride_id, place_id, weather_hour AS date, member_casual, rideable_type FROM (${rides_with_weather})
)
SELECT
    place_id, date, temp, temp_feel, humidity, rain, ${comfort_level} AS comfort_index, count(ride_id) AS total_rides,
    count(*) FILTER (member_casual = 'member') AS member_rides,
    count(*) FILTER (member_casual = 'casual') AS casual_rides,
    count(*) FILTER (rideable_type = 'electric_bike') AS electric_bike_rides
FROM (${hourly_weather}) LEFT JOIN rides USING (place_id, date)
WHERE place_id IN (SELECT place_id FROM rides)
GROUP BY ALL
