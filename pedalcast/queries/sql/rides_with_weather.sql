WITH rides AS (
    SELECT *, date_trunc('hour', started_utc) AS date
    FROM (
        SELECT *, ${utc_time} AS started_utc
        FROM (SELECT *, started_at AS local_time FROM (${rides_clean})) LEFT JOIN (${place_zones}) USING (place_id)
    )
),
hours AS (SELECT *, ${comfort_level} AS comfort_index FROM (${hourly_weather}))
SELECT
    ride_id, place_id, started_at, rideable_type, member_casual, duration, started_utc, date AS weather_hour,
    temp, temp_feel, humidity, rain, comfort_index
FROM rides LEFT JOIN hours USING (place_id, date)
