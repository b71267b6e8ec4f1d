WITH hours AS (
    SELECT *, avg(total_rides) OVER (PARTITION BY place_id, date_trunc('month', date)) AS usual
    FROM (${hourly_demand_weather})
)
SELECT
    place_id, year(date)::INT AS year, month(date)::INT AS month, comfort_index, count(*) AS n_hours,
    sum(total_rides)::BIGINT AS total_rides,
    sum(member_rides)::BIGINT AS member_rides, sum(casual_rides)::BIGINT AS casual_rides,
    avg(total_rides) AS rides_per_hour, avg(total_rides) / nullif(max(usual), 0) AS lift
FROM hours
GROUP BY ALL
