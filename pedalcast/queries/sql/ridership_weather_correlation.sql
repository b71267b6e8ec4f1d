SELECT
    place_id, count(*) AS n_days,
    if(n_days >= 3, nullif(corr(total_rides, temp_mean), 'NaN'::DOUBLE), NULL) AS temp_correlation,
    if(n_days >= 3, nullif(corr(total_rides, humidity_mean), 'NaN'::DOUBLE), NULL) AS humidity_correlation,
    if(n_days >= 3, nullif(corr(total_rides, rain_total), 'NaN'::DOUBLE), NULL) AS rain_correlation
FROM (${daily_ridership_weather})
WHERE n_hours = 24
GROUP BY place_id
