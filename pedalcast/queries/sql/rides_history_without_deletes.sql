WITH changes AS (
    SELECT *
    FROM (${tracked_rides})
    QUALIFY checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY ride_id ORDER BY run_at)
)
SELECT
    * EXCLUDE (identity, checked, run_at),
    run_at AS valid_from, lead(run_at) OVER (PARTITION BY ride_id ORDER BY run_at) AS valid_to
FROM changes
