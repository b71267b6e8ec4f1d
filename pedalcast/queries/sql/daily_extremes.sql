SELECT place_id, date, temp, day_temp_max, day_temp_min FROM (${hourly_weather})
