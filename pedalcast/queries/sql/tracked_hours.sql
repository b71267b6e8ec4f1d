SELECT *, (place_id, date) AS identity, (temp, temp_feel, humidity, rain) AS checked FROM (${hours_by_run})
