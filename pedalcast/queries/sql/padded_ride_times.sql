SELECT
    ride_id,
    started_at || if(contains(started_at, '.'), '', '.000000') AS started_at,
    ended_at || if(contains(ended_at, '.'), '', '.000000') AS ended_at
FROM rides_raw
