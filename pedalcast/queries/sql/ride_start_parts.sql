SELECT ride_id, started_at, start_year, start_month, start_day, hour(started_at)::INT AS start_hour
FROM (${rides_clean})
