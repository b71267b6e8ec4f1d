SELECT o.* EXCLUDE (polled_at), run_at
FROM (SELECT run_at FROM ride_reloads UNION SELECT run_at FROM hourly_reloads)
JOIN (${polled_observations}) o ON polled_at <= run_at
QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY run_at, place_id)
