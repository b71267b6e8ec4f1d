WITH runs AS (${passed_runs}),
tracked AS (
    SELECT *, (place_id, date) AS identity, (temp, temp_feel, humidity, rain)::VARCHAR AS checked
    FROM (${current_weather_by_run})
)
SELECT * FROM (${versions})
