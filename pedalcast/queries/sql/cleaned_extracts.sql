-- The rides of `extracts`, each run_at cleaned on its own.
SELECT
    ride_id, rideable_type, started AS started_at, ended AS ended_at,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat, start_lng, end_lat, end_lng, member_casual,
    year(started)::INT AS start_year, month(started)::INT AS start_month, day(started)::INT AS start_day,
    printf('%.2f', (epoch_us(ended) - epoch_us(started))::DOUBLE / 1e6 / 60)::DOUBLE AS duration,
    place_id, run_at
FROM (
    SELECT *, try_cast(started_at[:26] AS TIMESTAMP) AS started, try_cast(ended_at[:26] AS TIMESTAMP) AS ended
    FROM (${graded_rides})
    WHERE missing_column IS NULL AND malformed_column IS NULL
    QUALIFY count(*) OVER (PARTITION BY run_at, ride_id) = 1
)
