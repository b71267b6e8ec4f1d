WITH rides AS (SELECT * FROM (${rides_clean}) JOIN (${place_zones}) USING (place_id)),
starts AS (SELECT ride_id, ${utc_time} AS start_utc FROM (SELECT *, started_at AS local_time FROM rides)),
ends AS (
    -- DuckDB itself reads a repeated time as its second occurrence.
    SELECT ride_id, ${utc_time} AS first_end, timezone('UTC', timezone(zone, local_time)) AS second_end
    FROM (SELECT *, ended_at AS local_time FROM rides)
),
timed AS (
    SELECT *, epoch_us(if(first_end < start_utc, second_end, first_end)) - epoch_us(start_utc) AS elapsed
    FROM rides JOIN starts USING (ride_id) JOIN ends USING (ride_id)
)
SELECT ride_id, place_id, started_at, ended_at, duration, printf('%.2f', elapsed / 1e6 / 60)::DOUBLE AS elapsed_minutes
FROM timed
WHERE elapsed <> epoch_us(ended_at) - epoch_us(started_at)
