WITH n AS (
    SELECT run_at, start_year AS year, start_month AS month, ${monthly_measures} FROM (${rides_by_run}) GROUP BY ALL
),
o AS (SELECT n.* REPLACE (next_run AS run_at) FROM n JOIN (${ride_runs}) USING (run_at) WHERE next_run IS NOT NULL),
fresh AS (SELECT * FROM n EXCEPT SELECT * FROM o),
outdated AS (SELECT * FROM o EXCEPT SELECT * FROM n)
SELECT
    run_at, year, month,
    CASE
        WHEN outdated.total_rides IS NULL THEN 'added'
        WHEN fresh.total_rides IS NULL THEN 'removed'
        ELSE 'revised'
    END AS change,
    coalesce(fresh.total_rides, 0) AS total_rides,
    coalesce(fresh.member_rides, 0) AS member_rides,
    coalesce(fresh.casual_rides, 0) AS casual_rides,
    coalesce(fresh.electric_bike_rides, 0) AS electric_bike_rides,
    coalesce(fresh.docked_bike_rides, 0) AS docked_bike_rides,
    coalesce(fresh.classic_bike_rides, 0) AS classic_bike_rides,
    fresh.average_duration,
    coalesce(fresh.total_rides, 0) - coalesce(outdated.total_rides, 0) AS total_delta
FROM fresh FULL JOIN outdated USING (run_at, year, month)
