WITH pairs AS (
    SELECT place_id, lag(h) OVER (PARTITION BY place_id ORDER BY date) AS a, h AS b FROM (${hourly_weather}) h
),
missing AS (
    SELECT *, count(*) OVER (PARTITION BY place_id, a.date) AS gap_hours,
        if(gap_hours <= 6, (epoch(date) - epoch(a.date)) / (epoch(b.date) - epoch(a.date)), NULL) AS along
    FROM (
        SELECT *, unnest(range(date_trunc('hour', a.date) + INTERVAL 1 HOUR, b.date, INTERVAL 1 HOUR)) AS date
        FROM pairs
    )
)
SELECT
    place_id, date, gap_hours,
    a.temp * (1 - along) + b.temp * along AS temp,
    a.temp_feel * (1 - along) + b.temp_feel * along AS temp_feel,
    a.humidity * (1 - along) + b.humidity * along AS humidity,
    a.rain * (1 - along) + b.rain * along AS rain
FROM missing
