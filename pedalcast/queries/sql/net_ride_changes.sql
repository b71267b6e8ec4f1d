WITH rides AS (${tracked_rides}),
o AS (SELECT * FROM rides WHERE run_at = (SELECT min(run_at) FROM ride_reloads)),
n AS (SELECT * FROM rides WHERE run_at = (SELECT max(run_at) FROM ride_reloads))
SELECT
    ride_id,
    CASE
        WHEN o.identity IS NULL THEN 'inserted'
        WHEN n.identity IS NULL THEN 'deleted'
        WHEN o.checked <> n.checked THEN 'changed'
        ELSE 'unchanged'
    END AS change
FROM o FULL JOIN n USING (ride_id)
