SELECT ride_id, place_id, start_station_id, end_station_id FROM (${rides_clean})
