SELECT ride_id, minutes FROM (${rounded_durations})
