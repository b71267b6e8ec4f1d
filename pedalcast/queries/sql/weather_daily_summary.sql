SELECT
    place_id, date::DATE AS weather_day, count(*) AS n_hours, max(temp) AS day_temp_max, min(temp) AS day_temp_min,
    first(date ORDER BY temp DESC, date) AS hottest_at, first(date ORDER BY temp, date) AS coldest_at,
    avg(temp) AS temp_mean, avg(humidity) AS humidity_mean, sum(rain) AS rain_total,
    count(*) FILTER (level = 1) AS comfort_1_hours, count(*) FILTER (level = 2) AS comfort_2_hours,
    count(*) FILTER (level = 3) AS comfort_3_hours, count(*) FILTER (level = 4) AS comfort_4_hours
FROM (SELECT *, ${comfort_level} AS level FROM (${hourly_weather}))
GROUP BY ALL
