SELECT * EXCLUDE (payload_id) FROM (${merged_hourly_weather})
