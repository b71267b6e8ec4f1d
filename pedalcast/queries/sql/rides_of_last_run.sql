SELECT * EXCLUDE (run_at) FROM (${rides_by_run}) WHERE run_at = (SELECT max(run_at) FROM ride_reloads)
