WITH responses AS (SELECT * FROM hourly_reloads)
SELECT * EXCLUDE (payload_id) FROM (${response_hours})
