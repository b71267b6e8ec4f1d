SELECT * FROM (${rides_clean}) ORDER BY ride_id LIMIT 5
