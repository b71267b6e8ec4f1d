SELECT * FROM (${stored_weather}) WHERE date IS NOT NULL
