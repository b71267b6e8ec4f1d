WITH compared AS (
    SELECT
        ride_id, valid_from, run_at,
        v.start_station_id = r.start_station_id AS start_station_id,
        v.end_station_id = r.end_station_id AS end_station_id,
        v.start_lat = r.start_lat AS start_lat, v.start_lng = r.start_lng AS start_lng,
        v.end_lat = r.end_lat AS end_lat, v.end_lng = r.end_lng AS end_lng,
        v.member_casual = r.member_casual AS member_casual
    FROM (${rides_history}) v JOIN (${rides_by_run}) r USING (ride_id)
    WHERE valid_to IS NULL AND run_at >= valid_from
),
stale AS (
    SELECT * FROM compared UNPIVOT (agrees FOR column_name IN (COLUMNS(* EXCLUDE (ride_id, valid_from, run_at))))
    QUALIFY NOT bool_or(agrees) OVER (PARTITION BY ride_id, column_name ORDER BY run_at DESC)
)
SELECT ride_id, column_name, valid_from, min(run_at) AS stale_since FROM stale GROUP BY ALL
