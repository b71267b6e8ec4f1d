SELECT ride_id, r.place_id, started_at, poll_seq, date AS observed_at, temp, temp_feel, humidity, rain, comfort_index
FROM (${rides_clean}) r
JOIN (${weather_comfort}) o ON o.place_id = r.place_id AND date BETWEEN started_at - INTERVAL 60 MINUTE AND started_at
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY date DESC, poll_seq DESC) = 1
