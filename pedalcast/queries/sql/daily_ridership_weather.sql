WITH days AS (
    SELECT
        place_id, date::DATE AS weather_day, count(*) AS n_hours,
        sum(total_rides)::BIGINT AS total_rides, sum(casual_rides)::BIGINT AS casual_rides,
        max(temp) AS day_temp_max, min(temp) AS day_temp_min,
        avg(temp) AS temp_mean, avg(humidity) AS humidity_mean, sum(rain) AS rain_total
    FROM (${hourly_demand_weather})
    GROUP BY ALL
)
SELECT
    *,
    avg(total_rides) OVER (PARTITION BY place_id ORDER BY weather_day RANGE INTERVAL 6 DAY PRECEDING) AS rides_7d_mean
FROM days
