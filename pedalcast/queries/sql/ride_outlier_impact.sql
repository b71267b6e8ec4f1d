WITH rides AS (SELECT place_id, start_year AS year, start_month AS month, duration FROM (${rides_clean})),
everything AS (
    SELECT
        place_id, year, month, count(*) AS total_rides,
        count(*) FILTER (duration > 1500) AS long_rides,
        count(*) FILTER (duration <= 0) AS nonpositive_rides,
        ${average_duration} AS average_duration
    FROM rides
    GROUP BY ALL
),
limited AS (
    SELECT place_id, year, month, ${average_duration} AS average_within_limit
    FROM rides
    WHERE duration <= 1500
    GROUP BY ALL
)
SELECT * FROM everything LEFT JOIN limited USING (place_id, year, month)
