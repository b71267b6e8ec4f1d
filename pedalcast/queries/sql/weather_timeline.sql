WITH hours AS (${hourly_weather}),
line AS (
    SELECT place_id, date AS date_utc, 'archive' AS source, temp, temp_feel, humidity, rain FROM hours
    UNION ALL
    SELECT place_id, date_utc, 'live', temp, temp_feel, humidity, rain
    FROM (${observations_in_utc}) o
    WHERE coalesce(date_utc > (SELECT max(date) FROM hours WHERE place_id = o.place_id), TRUE)
    QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY place_id, date_utc)
)
SELECT *, ${comfort_level} AS comfort_index FROM line
