-- Of the four checked columns, only the comfort table's date can be null.
SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run
FROM (
    (SELECT run_at FROM ride_reloads UNION SELECT run_at FROM hourly_reloads)
    EXCEPT SELECT run_at FROM (${current_weather_by_run}) WHERE date IS NULL
)
