WITH extracts AS (SELECT * FROM rides_raw)
SELECT
    ride_id, started_at, ended_at, place_id, file_month,
    CASE
        WHEN missing_column IS NOT NULL THEN 'missing_value'
        WHEN malformed_column IS NOT NULL THEN 'malformed_time'
        ELSE 'repeated_id'
    END AS reason,
    coalesce(missing_column, malformed_column, 'ride_id') AS column_name
FROM (${graded_rides})
QUALIFY reason <> 'repeated_id' OR count(*) OVER (PARTITION BY ride_id, reason) > 1
