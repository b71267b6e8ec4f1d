-- The number under way can only peak when a ride starts or a day does.
WITH rides AS (SELECT * FROM (${rides_within_duration_limit}) WHERE ended_at > started_at),
events AS (
    SELECT place_id, started_at AS instant, 1 AS change FROM rides
    UNION ALL SELECT place_id, ended_at, -1 FROM rides
    UNION ALL SELECT place_id, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)), 0 FROM rides
),
levels AS (
    SELECT place_id, instant, sum(sum(change)) OVER (PARTITION BY place_id ORDER BY instant) AS under_way
    FROM events
    GROUP BY place_id, instant
)
SELECT place_id, instant::DATE AS ride_day, under_way::BIGINT AS peak_rides, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY place_id, ride_day ORDER BY under_way DESC, instant) = 1
