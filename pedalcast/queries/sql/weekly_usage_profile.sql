WITH rides AS (SELECT *, isodow(started_at) AS weekday, hour(started_at) AS hour FROM (${rides_clean})),
week AS (
    SELECT *, unnest(range(24)) AS hour
    FROM (SELECT place_id, unnest(range(1, 8)) AS weekday FROM (SELECT DISTINCT place_id FROM rides))
)
SELECT
    place_id, weekday::INT AS weekday, hour::INT AS hour, count(ride_id) AS total_rides,
    count(*) FILTER (member_casual = 'member') AS member_rides,
    count(*) FILTER (member_casual = 'casual') AS casual_rides,
    count(ride_id) / sum(count(ride_id)) OVER (PARTITION BY place_id) AS share
FROM week LEFT JOIN rides USING (place_id, weekday, hour)
GROUP BY place_id, week.weekday, week.hour
