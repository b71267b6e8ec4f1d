SELECT ride_id, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS started FROM (${rides_clean})
