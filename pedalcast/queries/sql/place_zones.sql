SELECT place_id, tz_id AS zone FROM places WHERE tz_id IN (SELECT name FROM pg_timezone_names())
