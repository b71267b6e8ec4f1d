SELECT * FROM rides_raw UNION ALL BY NAME SELECT * FROM ride_reloads
