WITH n AS (${tracked_rides}),
o AS (SELECT n.* REPLACE (next_run AS run_at) FROM n JOIN (${ride_runs}) USING (run_at) WHERE next_run IS NOT NULL)
SELECT
    run_at, ride_id,
    CASE
        WHEN o.identity IS NULL THEN 'inserted'
        WHEN n.identity IS NULL THEN 'deleted'
        WHEN o.checked <> n.checked THEN 'changed'
        ELSE 'unchanged'
    END AS change,
    nullif(concat_ws(
        ',',
        if(o.rideable_type <> n.rideable_type, 'rideable_type', NULL),
        if(o.started_at <> n.started_at, 'started_at', NULL),
        if(o.ended_at <> n.ended_at, 'ended_at', NULL),
        if(o.start_station_name <> n.start_station_name, 'start_station_name', NULL),
        if(o.end_station_name <> n.end_station_name, 'end_station_name', NULL)
    ), '') AS changed_columns
FROM n FULL JOIN o USING (run_at, ride_id)
