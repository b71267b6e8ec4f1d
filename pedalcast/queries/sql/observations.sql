SELECT * EXCLUDE (polled_at) FROM (${polled_observations})
