SELECT place_id, start_station_id, ${average_duration} AS average_duration FROM (${rides_clean}) GROUP BY ALL
