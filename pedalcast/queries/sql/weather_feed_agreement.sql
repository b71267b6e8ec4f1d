WITH live AS (
    SELECT *, ${comfort_level} AS level FROM (${observations_in_utc}) WHERE temp + humidity + rain IS NOT NULL
),
hours AS (SELECT *, ${comfort_level} AS level FROM (${hourly_weather}))
SELECT
    live.place_id, count(*) AS n_pairs, avg(live.temp - hours.temp) AS temp_bias,
    avg(abs(live.temp - hours.temp)) AS temp_mae,
    avg(abs(live.humidity - hours.humidity)) AS humidity_mae, avg(abs(live.rain - hours.rain)) AS rain_mae,
    count(*) FILTER (live.level = hours.level) AS comfort_matches
FROM live JOIN hours ON hours.place_id = live.place_id AND hours.date = date_trunc('hour', live.date_utc)
GROUP BY ALL
