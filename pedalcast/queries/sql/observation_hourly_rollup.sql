SELECT
    place_id, date_trunc('hour', date) AS hour_start, count(*) AS n_observations,
    avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max,
    avg(humidity) AS humidity_mean, max(rain) AS rain_max
FROM (${merged_observations})
WHERE date IS NOT NULL
GROUP BY ALL
