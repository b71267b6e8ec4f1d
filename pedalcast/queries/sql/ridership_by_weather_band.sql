SELECT
    (floor(temp / 10) * 10)::INT AS temp_band,
    CASE WHEN rain > 10 THEN 'heavy' WHEN rain > 0 THEN 'light' ELSE 'dry' END AS rain_band,
    count(*) AS n_hours, sum(total_rides)::BIGINT AS total_rides, avg(total_rides) AS rides_per_hour,
    sum(casual_rides) / nullif(sum(total_rides), 0) AS casual_share,
    sum(electric_bike_rides) / nullif(sum(total_rides), 0) AS electric_share
FROM (${hourly_demand_weather})
GROUP BY ALL
