SELECT place_id, date, temp, humidity, rain, ${comfort_level} AS comfort_index FROM (${hourly_weather})
