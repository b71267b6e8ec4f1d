WITH runs AS (${passed_runs}),
rides AS (${rides_by_run}),
polls AS (${current_weather_by_run}),
history AS (
    SELECT 'rides' AS kind, valid_from, valid_to FROM (WITH tracked AS (${tracked_rides}) SELECT * FROM (${versions}))
    UNION ALL SELECT 'hourly', valid_from, valid_to
        FROM (WITH tracked AS (${tracked_hours}) SELECT * FROM (${versions}))
    UNION ALL SELECT 'current', valid_from, valid_to FROM (${checked_weather_history})
)
SELECT
    r.run_at,
    (SELECT count(DISTINCT (start_year, start_month)) FROM rides WHERE run_at = r.run_at) AS summary_rows,
    (SELECT count(*) FROM rides WHERE run_at = r.run_at) AS total_rides,
    (SELECT count(*) FROM polls WHERE run_at = r.run_at) AS comfort_rows,
    (SELECT count(*) FROM polls WHERE run_at = r.run_at AND date IS NULL) AS check_failures,
    r.run_at IN (SELECT run_at FROM runs) AS passed,
    (SELECT count(*) FROM history WHERE kind = 'rides' AND valid_from <= r.run_at) AS ride_versions,
    (SELECT count(*) FROM history WHERE kind = 'hourly' AND valid_from <= r.run_at) AS hourly_versions,
    (SELECT count(*) FROM history WHERE kind = 'current' AND valid_from <= r.run_at) AS current_versions,
    (SELECT count(*) FROM history WHERE valid_from <= r.run_at AND coalesce(valid_to > r.run_at, TRUE)) AS open_versions
FROM (SELECT run_at FROM ride_reloads UNION SELECT run_at FROM hourly_reloads) r
