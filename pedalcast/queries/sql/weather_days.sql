SELECT place_id, date, date::DATE AS weather_day FROM (${hourly_weather})
