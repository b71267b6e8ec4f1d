WITH responses AS (SELECT *, NULL AS run_at FROM hourly_payloads)
SELECT * EXCLUDE (run_at) FROM (${response_hours})
