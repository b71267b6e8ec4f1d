WITH hours AS (${hourly_demand_weather}),
wet AS (
    SELECT h.*, earlier.total_rides AS week_before,
        h.date - INTERVAL 1 HOUR IS DISTINCT FROM lag(if(h.rain > 0, h.date, NULL)) OVER in_order AS begins
    FROM hours h LEFT JOIN hours earlier ON earlier.place_id = h.place_id AND earlier.date = h.date - INTERVAL 168 HOUR
    WINDOW in_order AS (PARTITION BY h.place_id ORDER BY h.date)
    QUALIFY h.rain > 0
)
SELECT
    place_id, min(date) AS first_hour, max(date) AS last_hour, count(*) AS n_hours, sum(rain) AS rain_total,
    sum(total_rides)::BIGINT AS total_rides,
    if(count(week_before) = count(*), sum(week_before), NULL)::BIGINT AS rides_week_before
FROM (SELECT *, count_if(begins) OVER (PARTITION BY place_id ORDER BY date) AS spell FROM wet)
GROUP BY place_id, spell
