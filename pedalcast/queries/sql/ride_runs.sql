SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run
FROM (SELECT DISTINCT run_at FROM ride_reloads)
