SELECT poll_seq, place_id, date, temp, temp_feel, humidity, rain, ${calendar_parts}, polled_at
FROM (${judged_polls})
WHERE reason IS NULL
